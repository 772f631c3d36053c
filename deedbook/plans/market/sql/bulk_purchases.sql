WITH @recorded_sales
SELECT postcode, sale_date, price, count(DISTINCT property_key) AS property_count,
    count(*) AS row_count, price / property_count AS price_per_property
FROM recorded_sales WHERE sale_date IS NOT NULL AND price >= 1 AND length(outcode) >= 2
GROUP BY postcode, sale_date, price HAVING property_count >= 3
