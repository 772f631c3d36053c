WITH @line_sales
SELECT sale_month, county, count(*) AS sale_count, sum(price)::BIGINT AS total_price
FROM monthly_sales
WHERE record_stat = 'A' AND price >= 1 AND datediff('month', sale_month, file_month) <= 3
    AND datediff('month', sale_month, (SELECT max(file_month) FROM monthly_lines)) >= 4
GROUP BY ALL
