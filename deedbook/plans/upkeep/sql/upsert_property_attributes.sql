WITH @country_update,
places AS (
    SELECT property_key, arg_max(struct_pack(postcode, town_city, district, county), seq) AS given
    FROM batch WHERE length(outcode) >= 2 GROUP BY ALL
),
merged AS (
    SELECT property_key, coalesce(k.property_id, p.property_id) AS property_id,
        coalesce(given, struct_pack(postcode, town_city, district, county)) AS place,
        CASE WHEN k.doc_id IS NULL THEN 'inserted'
             WHEN given <> struct_pack(postcode, town_city, district, county) THEN 'updated'
             ELSE 'unchanged' END AS outcome
    FROM known k
    FULL JOIN places USING (property_key)
    LEFT JOIN new_properties p USING (property_key)
)
SELECT property_key, property_id, place.*, outcome FROM merged
