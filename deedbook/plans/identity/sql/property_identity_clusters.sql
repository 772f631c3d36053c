WITH RECURSIVE @recorded_sales,
addresses AS (
    SELECT DISTINCT property_key, @address_fields FROM recorded_sales
    WHERE paon <> '' AND street <> ''
),
links AS (
    SELECT DISTINCT a.property_key AS source, b.property_key AS target
    FROM addresses a JOIN addresses b USING (paon, saon, street)
    WHERE (a.postcode = b.postcode AND a.postcode <> '')
        OR (a.locality = b.locality AND a.town_city = b.town_city AND a.town_city <> '')
),
reachable AS (
    SELECT property_key, property_key AS reached FROM recorded_sales
    UNION
    SELECT property_key, target FROM reachable JOIN links ON source = reached
)
SELECT property_key, cluster_key, count(*) OVER w AS cluster_keys,
    (sum(sales) OVER w)::BIGINT AS cluster_sales
FROM (SELECT property_key, min(reached) AS cluster_key FROM reachable GROUP BY ALL)
JOIN (SELECT property_key, count(*) AS sales FROM recorded_sales GROUP BY ALL) USING (property_key)
WINDOW w AS (PARTITION BY cluster_key)
