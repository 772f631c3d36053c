WITH ids AS (
    SELECT @id_columns
    FROM (SELECT property_id FROM stored_properties UNION SELECT property_id FROM stored_transactions)
),
used AS (
    SELECT id_prefix AS outcode, max(id_number) AS highest, count(DISTINCT id_number) AS numbers
    FROM ids WHERE id_number IS NOT NULL GROUP BY ALL
)
SELECT outcode, c.last_number AS saved_number, coalesce(highest, 0) AS highest_number,
    coalesce(numbers, 0) AS numbers_used, greatest(saved_number, highest_number) AS last_number,
    CASE WHEN saved_number IS NULL THEN 'missing' WHEN saved_number < highest_number THEN 'behind'
         WHEN saved_number = highest_number THEN 'level' ELSE 'ahead' END AS counter_state
FROM id_counters c FULL JOIN used USING (outcode)
