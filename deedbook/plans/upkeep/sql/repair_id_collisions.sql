WITH @keyed_properties,
claims AS (
    SELECT property_id AS old_property_id, property_key, min(doc_id) AS first_doc_id,
        arg_min(outcode, doc_id) AS outcode
    FROM keyed_properties GROUP BY ALL
),
contested AS (
    SELECT *, first_doc_id = min(first_doc_id) OVER w AS keeps
    FROM claims WINDOW w AS (PARTITION BY old_property_id) QUALIFY count(*) OVER w > 1
)
SELECT old_property_id, property_key, first_doc_id,
    if(keeps, old_property_id, printf('%s-%04d', outcode, greatest(last_number, 0)
        + row_number() OVER (PARTITION BY outcode, keeps ORDER BY first_doc_id))) AS property_id,
    (SELECT count(*) FROM stored_transactions t WHERE t.property_id = old_property_id)
        AS transactions_in_doubt
FROM contested LEFT JOIN high_marks USING (outcode)
