WITH @line_sales, @keyed_properties
SELECT property_key, seq, @transaction_fields
FROM monthly_sales ANTI JOIN keyed_properties USING (property_key)
