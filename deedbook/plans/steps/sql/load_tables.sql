WITH @country_load
SELECT property_id, 1::BIGINT AS properties, count(*) AS sales FROM assigned GROUP BY property_id
