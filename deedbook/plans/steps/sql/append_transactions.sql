WITH @country_update
SELECT property_id, @transaction_fields, NULL::DATE AS file_month FROM stored_transactions
UNION ALL
SELECT property_id, @transaction_fields, file_month FROM assigned
