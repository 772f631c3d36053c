WITH @live_sales
SELECT sale_year,
    CASE grouping(county, district, outcode) WHEN 0 THEN 'outcode' WHEN 1 THEN 'district'
         WHEN 3 THEN 'county' ELSE 'country' END AS area_level,
    county, district, outcode, count(*) AS sale_count,
    count(DISTINCT property_id) AS property_count, sum(price)::BIGINT AS total_price,
    count(*) FILTER (old_new = 'Y') AS new_build_sales,
    count(*) FILTER (duration = 'L') AS leasehold_sales, count(*) FILTER (ptype = 'F') AS flat_sales
FROM live_sales GROUP BY sale_year, ROLLUP (county, district, outcode)
