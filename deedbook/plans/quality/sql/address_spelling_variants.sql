WITH @recorded_sales,
folded AS (
    SELECT property_key, count(*) AS sale_count,
        trim(regexp_replace(regexp_replace(
            translate(property_key, 'abcdefghijklmnopqrstuvwxyz.', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            '[ \t\xA0]+', ' ', 'g'), ' *, *', ',', 'g'), ' ') AS folded_key
    FROM recorded_sales GROUP BY property_key
)
SELECT property_key, folded_key, sale_count,
    count(*) OVER (PARTITION BY folded_key) AS variant_count,
    first(property_key) OVER (PARTITION BY folded_key ORDER BY sale_count DESC, property_key)
        AS usual_key
FROM folded QUALIFY variant_count > 1
