WITH @line_sales
SELECT district, sale_month, count(*) AS sale_count, sum(price)::BIGINT AS total_price,
    avg(price) AS mean_price
FROM (
    FROM monthly_sales
    QUALIFY row_number() OVER (PARTITION BY tran_uid ORDER BY file_month DESC, seq DESC) = 1
)
WHERE record_stat <> 'D' AND sale_date IS NOT NULL AND price >= 1
GROUP BY ALL
