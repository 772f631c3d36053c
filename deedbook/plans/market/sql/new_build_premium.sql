WITH @live_sales
SELECT district, sale_year, ptype, count(*) FILTER (old_new = 'Y') AS new_count,
    count(*) FILTER (old_new = 'N') AS established_count,
    median(price) FILTER (old_new = 'Y') AS new_median,
    median(price) FILTER (old_new = 'N') AS established_median,
    new_median / established_median AS premium_factor
FROM live_sales GROUP BY district, sale_year, ptype HAVING new_count > 0 AND established_count > 0
