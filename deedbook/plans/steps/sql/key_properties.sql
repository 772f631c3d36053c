WITH @keyed_properties
SELECT doc_id, property_key, property_id FROM keyed_properties
