WITH @keyed_properties
SELECT property_key, arg_max(property_id, preference) AS property_id,
    arg_max(doc_id, preference) AS doc_id, arg_max(postcode, preference) AS postcode,
    count(*) AS row_count, count(DISTINCT property_id) AS id_count
FROM keyed_properties GROUP BY property_key
