try_cast(regexp_extract(property_id, '-([0-9]{1,18})$', 1) AS BIGINT) AS id_number,
CASE WHEN id_number IS NOT NULL THEN regexp_replace(property_id, '-[0-9]+$', '') END AS id_prefix
