WITH @line_sales, @keyed_properties,
batch AS (SELECT *, 2 AS min_outcode_length FROM monthly_sales WHERE district = 'BIRMINGHAM'),
starts AS (FROM id_counters),
@known_by_postcode, @assigned_sales, @saved_counters,
places AS (
    SELECT property_key, @address_fields FROM known
    UNION ALL
    SELECT property_key, address.* FROM new_properties
)
SELECT property_key, property_id, is_new, p.postcode, p.town_city, p.district, p.county,
    count(*) AS sales_added, greatest(last_number, 0) AS last_number
FROM assigned JOIN places p USING (property_key) LEFT JOIN saved_counters USING (outcode)
GROUP BY ALL
