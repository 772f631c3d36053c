WITH @recorded_sales,
runs AS (
    SELECT *, row_number() OVER (PARTITION BY property_key ORDER BY sale_date, seq) AS n,
        n - row_number() OVER (
            PARTITION BY property_key, postcode, town_city, district, county ORDER BY sale_date, seq
        ) AS run
    FROM recorded_sales WHERE sale_date IS NOT NULL
),
versions AS (
    SELECT property_key, postcode, town_city, district, county, run, min(n) AS first_n,
        min(sale_date) AS valid_from, count(*) AS sale_count
    FROM runs GROUP BY ALL
)
SELECT property_key, row_number() OVER w AS version_no, postcode, town_city, district, county,
    valid_from, lead(valid_from) OVER w AS valid_to, sale_count
FROM versions WINDOW w AS (PARTITION BY property_key ORDER BY first_n)
