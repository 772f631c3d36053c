WITH @country_load
SELECT property_id, address.* FROM new_properties
