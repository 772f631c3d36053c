WITH @line_sales, @keyed_properties
SELECT file_month, doc_id, property_id, postcode, property_key
FROM keyed_properties
JOIN (SELECT DISTINCT file_month, postcode FROM monthly_sales) USING (postcode)
