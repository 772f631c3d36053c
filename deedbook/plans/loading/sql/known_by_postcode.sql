known AS (
    FROM keyed_properties WHERE postcode IN (SELECT postcode FROM batch)
    QUALIFY preference = max(preference) OVER (PARTITION BY property_key)
)
