WITH @live_sales
SELECT district, sale_month, ptype, count(*) AS sale_count, sum(price)::BIGINT AS total_price,
    avg(price) AS mean_price, median(price) AS median_price,
    min(price) AS min_price, max(price) AS max_price
FROM live_sales GROUP BY ALL
