WITH @line_sales
SELECT DISTINCT outcode, greatest(last_number, 0) AS last_number
FROM monthly_sales LEFT JOIN id_counters USING (outcode)
