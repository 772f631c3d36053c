WITH @country_update
SELECT property_id, @address_fields, NULL::DATE AS file_month FROM stored_properties
UNION ALL
SELECT property_id, address.*, file_month
FROM (SELECT property_id, address, min(file_month) AS file_month FROM assigned WHERE is_new GROUP BY ALL)
