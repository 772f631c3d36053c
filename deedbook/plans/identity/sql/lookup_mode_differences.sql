WITH @line_sales, @keyed_properties,
manifests AS (SELECT DISTINCT file_month, postcode FROM monthly_sales)
SELECT s.seq, s.file_month, s.property_key, s.postcode,
    arg_max(property_id, preference) AS id_by_key,
    arg_max(property_id, preference) FILTER (m.postcode IS NOT NULL) AS id_by_postcode
FROM monthly_sales s
JOIN keyed_properties p ON s.property_key = p.property_key
LEFT JOIN manifests m ON m.file_month = s.file_month AND m.postcode = p.postcode
GROUP BY ALL HAVING id_by_postcode IS DISTINCT FROM id_by_key
