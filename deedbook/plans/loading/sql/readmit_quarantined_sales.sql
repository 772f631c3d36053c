WITH @country_load,
homes AS (
    SELECT property_key, property_id, address.* FROM new_properties
    WHERE address.paon <> '' AND address.street <> '' AND address.town_city <> ''
)
SELECT seq, homes.property_key, property_id, @transaction_fields
FROM history_sales JOIN homes USING (paon, saon, street, locality, town_city)
WHERE length(outcode) < 2 AND tran_uid NOT IN (SELECT tran_uid FROM assigned)
QUALIFY count(*) OVER (PARTITION BY seq) = 1
