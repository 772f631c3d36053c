WITH @keyed_properties, @current_properties,
survivors AS (
    SELECT property_id, arg_max(property_id, preference) OVER (PARTITION BY property_key) AS kept
    FROM keyed_properties SEMI JOIN current_properties USING (doc_id)
)
SELECT doc_id, tran_uid, t.property_id AS old_property_id,
    coalesce(kept, t.property_id) AS property_id,
    coalesce(kept <> t.property_id, false) AS was_moved
FROM stored_transactions t LEFT JOIN survivors s ON s.property_id = t.property_id
