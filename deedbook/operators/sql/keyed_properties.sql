-- Stored properties with their keys, the preferred one per key, and each outcode's high mark.
keyed_properties AS (
    SELECT *, @key_columns, @id_columns,
        row_number() OVER (ORDER BY id_number NULLS FIRST, doc_id) AS preference
    FROM stored_properties
),
preferred_properties AS (
    FROM keyed_properties QUALIFY preference = max(preference) OVER (PARTITION BY property_key)
),
high_marks AS (
    SELECT outcode, max(last_number) AS last_number
    FROM (FROM id_counters UNION ALL SELECT id_prefix, id_number FROM keyed_properties)
    GROUP BY outcode
)
