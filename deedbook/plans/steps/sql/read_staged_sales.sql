WITH @staged_sales
SELECT * FROM staged_sales
