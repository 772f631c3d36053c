WITH @line_sales
SELECT county, district, count(*) AS sale_count, count(DISTINCT property_key) AS property_count,
    sum(price)::BIGINT AS total_price, min(seq) AS first_seq, max(seq) AS last_seq
FROM history_sales GROUP BY ALL
