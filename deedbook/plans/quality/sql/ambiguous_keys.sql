WITH @recorded_sales
SELECT property_key, count(*) AS sale_count, count(DISTINCT nullif(town_city, '')) AS town_count,
    count(DISTINCT nullif(county, '')) AS county_count,
    count(DISTINCT nullif(ptype, '')) AS type_count,
    count(DISTINCT nullif(postcode, '')) AS postcode_count
FROM recorded_sales GROUP BY ALL HAVING town_count > 1 OR county_count > 1 OR type_count > 1
