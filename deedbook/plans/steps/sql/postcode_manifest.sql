WITH @line_sales
SELECT DISTINCT postcode FROM monthly_sales
