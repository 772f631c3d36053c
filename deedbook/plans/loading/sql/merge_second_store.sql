WITH routed AS (@split_mixed_records), @keyed_properties,
theirs AS (
    SELECT seq, property_id AS source_id, @key_columns FROM routed WHERE kind = 'property'
    QUALIFY seq = max(seq) OVER (PARTITION BY property_id)
),
new_keys AS (
    SELECT property_key, arg_max(outcode, seq) AS outcode, min(seq) AS first_seq
    FROM theirs ANTI JOIN preferred_properties USING (property_key) GROUP BY ALL
),
ids AS (
    SELECT property_key, true AS is_new, printf('%s-%04d', outcode, greatest(last_number, 0)
        + row_number() OVER (PARTITION BY outcode ORDER BY first_seq)) AS property_id
    FROM new_keys LEFT JOIN high_marks USING (outcode)
    UNION ALL
    SELECT property_key, false, property_id FROM preferred_properties
),
sales AS (
    SELECT @transaction_fields, property_id AS source_id FROM routed WHERE kind = 'transaction'
    QUALIFY seq = max(seq) OVER (PARTITION BY tran_uid)
)
SELECT sales.*, property_id, is_new,
    CASE WHEN tran_uid IN (SELECT tran_uid FROM stored_transactions) THEN 'known'
         WHEN property_id IS NULL THEN 'orphan'
         WHEN price IS NULL THEN 'bad_price'
         ELSE 'appended' END AS outcome
FROM sales LEFT JOIN theirs USING (source_id) LEFT JOIN ids USING (property_key)
