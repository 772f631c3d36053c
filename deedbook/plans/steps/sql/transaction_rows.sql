WITH @country_load
SELECT property_id, @transaction_fields FROM assigned
