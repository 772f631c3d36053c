WITH @line_sales,
firsts AS (
    FROM monthly_sales WHERE record_stat = 'A' AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tran_uid ORDER BY file_month, seq) = 1
)
SELECT *,
    (sum(sale_count) OVER (PARTITION BY county, sale_month ORDER BY file_month))::BIGINT
        AS known_so_far,
    known_so_far / sum(sale_count) OVER (PARTITION BY county, sale_month) AS known_share
FROM (
    SELECT county, sale_month, file_month,
        datediff('month', sale_month, file_month)::INT AS lag_months, count(*) AS sale_count
    FROM firsts GROUP BY ALL
)
