WITH @country_update, @saved_counters
SELECT outcode, count(DISTINCT n) AS properties_added, count(*) AS transactions_added,
    sum(price)::BIGINT AS price_added, greatest(last_number, 0) AS last_number
FROM assigned LEFT JOIN saved_counters USING (outcode)
GROUP BY ALL
