saved_counters AS (
    SELECT outcode, max(last_number) AS last_number
    FROM (FROM id_counters UNION ALL SELECT outcode, n FROM new_properties)
    GROUP BY outcode
)
