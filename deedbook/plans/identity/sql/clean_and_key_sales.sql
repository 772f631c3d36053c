WITH @recorded_sales
SELECT * EXCLUDE (sale_date, sale_month, sale_year) FROM recorded_sales
