known AS (SELECT '' AS property_key, '' AS property_id WHERE false)
