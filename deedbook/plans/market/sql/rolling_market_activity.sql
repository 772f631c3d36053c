WITH @live_sales,
months AS (
    SELECT district,
        unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS m
    FROM live_sales GROUP BY district
)
SELECT months.district, m AS sale_month, count(*) FILTER (s.sale_month = m) AS sale_count,
    count(price) AS sales_12m, count(DISTINCT property_id) AS properties_12m,
    avg(price) AS mean_price_12m
FROM months LEFT JOIN live_sales s
    ON s.district = months.district AND s.sale_month BETWEEN m - INTERVAL 11 MONTH AND m
GROUP BY months.district, m
