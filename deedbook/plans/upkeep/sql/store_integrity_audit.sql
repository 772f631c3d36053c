WITH @keyed_properties
SELECT 'orphan_transactions' AS finding, property_id AS subject, count(*) AS row_count
FROM stored_transactions ANTI JOIN stored_properties USING (property_id) GROUP BY ALL
UNION ALL
SELECT 'repeated_tran_uid', tran_uid, count(*)
FROM stored_transactions GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'property_without_sales', property_id, count(*)
FROM stored_properties ANTI JOIN stored_transactions USING (property_id) GROUP BY ALL
UNION ALL
SELECT 'id_on_several_keys', property_id, count(*)
FROM keyed_properties GROUP BY ALL HAVING count(DISTINCT property_key) > 1
UNION ALL
SELECT 'key_with_several_ids', property_key, count(*)
FROM keyed_properties GROUP BY ALL HAVING count(DISTINCT property_id) > 1
UNION ALL
SELECT 'repeated_property', property_id, count(*)
FROM keyed_properties GROUP BY ALL HAVING count(DISTINCT [@address_fields]) < count(*)
UNION ALL
SELECT 'id_outcode_mismatch', property_id, count(*)
FROM keyed_properties GROUP BY ALL HAVING bool_or(id_prefix IS DISTINCT FROM outcode)
