WITH @line_sales, @keyed_properties
SELECT property_key, seq, @transaction_fields, property_id
FROM monthly_sales JOIN preferred_properties USING (property_key)
