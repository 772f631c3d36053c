SELECT seq, property_key, property_id, is_new, @transaction_fields,
    address.postcode, address.town_city, address.district, address.county
FROM assigned
