WITH @recorded_sales
SELECT property_key, min(seq) OVER w AS first_seq, count(*) OVER w AS sale_count,
    postcode, town_city, district, county
FROM recorded_sales WINDOW w AS (PARTITION BY property_key) QUALIFY seq = max(seq) OVER w
