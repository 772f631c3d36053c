WITH @line_sales, @live_sales,
versions AS (
    SELECT DATE '1900-01-01' AS since, 0 AS seq, tran_uid, district, sale_month, price, record_stat
    FROM live_sales
    UNION ALL
    SELECT file_month, seq, tran_uid, district, sale_month, price, record_stat FROM monthly_sales
),
releases AS (
    SELECT file_month, lead(file_month) OVER (ORDER BY file_month) AS next_month
    FROM (SELECT file_month FROM monthly_lines UNION SELECT DATE '1900-01-01')
),
figures AS (
    SELECT file_month, next_month, district, sale_month, count(*) AS n, sum(price)::BIGINT AS total,
        median(price::DOUBLE) AS middle
    FROM (
        FROM releases JOIN versions ON since <= file_month
        QUALIFY row_number() OVER (PARTITION BY file_month, tran_uid ORDER BY since DESC, seq DESC) = 1
    )
    WHERE record_stat <> 'D' AND price >= 1 AND sale_month IS NOT NULL GROUP BY ALL
)
SELECT file_month, district, sale_month, coalesce(a.n, 0) AS sale_count,
    coalesce(a.total, 0) AS total_price, a.middle AS median_price,
    coalesce(b.n, 0) AS previous_count, coalesce(b.total, 0) AS previous_total,
    b.middle AS previous_median
FROM figures a
FULL JOIN (SELECT * REPLACE (next_month AS file_month) FROM figures) b
    USING (file_month, district, sale_month)
WHERE file_month > DATE '1900-01-01'
    AND (a.n, a.total, a.middle) IS DISTINCT FROM (b.n, b.total, b.middle)
