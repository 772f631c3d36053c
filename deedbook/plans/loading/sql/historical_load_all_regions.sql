WITH @country_load
SELECT seq, property_id, @transaction_fields, address.* FROM assigned
