WITH @live_sales,
years AS (
    SELECT outcode, sale_year, count(*) AS sale_count, median(price) AS median_price
    FROM live_sales WHERE length(outcode) >= 2 GROUP BY ALL
)
SELECT y.*, y.median_price / p.median_price AS growth_factor,
    CASE WHEN growth_factor IS NOT NULL
         THEN rank() OVER (PARTITION BY y.sale_year ORDER BY growth_factor DESC NULLS LAST)
         END AS growth_rank
FROM years y LEFT JOIN years p ON p.outcode = y.outcode AND p.sale_year = y.sale_year - 1
