WITH @line_sales
SELECT * EXCLUDE (feed, file_month, raw_line, reason, sale_date, sale_month, sale_year)
FROM history_sales WHERE county = 'WEST MIDLANDS'
