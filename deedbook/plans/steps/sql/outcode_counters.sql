WITH @recorded_sales
SELECT outcode, coalesce(greatest(last_number, 0) + added, last_number) AS last_number
FROM id_counters
FULL JOIN (
    SELECT outcode, count(DISTINCT property_key) AS added FROM recorded_sales GROUP BY ALL
) USING (outcode)
