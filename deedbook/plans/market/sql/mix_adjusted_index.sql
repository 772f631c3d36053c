WITH @live_sales,
strata AS (
    SELECT county, sale_year, district, ptype, count(*) AS sales, sum(price) AS total,
        avg(price) AS mean, dense_rank() OVER (PARTITION BY county ORDER BY sale_year) AS n
    FROM live_sales GROUP BY county, sale_year, district, ptype
),
links AS (
    SELECT s.county, s.sale_year, count(e.sales) AS shared_strata,
        coalesce(sum(e.sales * s.mean) / sum(e.total), 1) AS link_factor
    FROM strata s LEFT JOIN strata e
        ON e.county = s.county AND e.district = s.district AND e.ptype = s.ptype AND e.n = s.n - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link_factor) OVER (PARTITION BY county ORDER BY sale_year) AS price_index
FROM links
