WITH @current_properties,
nested AS (
    SELECT property_id, list(struct_pack(@transaction_fields) ORDER BY doc_id) AS transactions
    FROM stored_transactions GROUP BY property_id
)
SELECT property_id, @address_fields, coalesce(transactions, []) AS transactions
FROM current_properties LEFT JOIN nested USING (property_id)
