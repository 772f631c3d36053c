WITH @live_sales,
holdings AS (
    SELECT ptype,
        lead(sale_date) OVER (PARTITION BY property_id ORDER BY sale_date, doc_id) AS resold_on,
        ((coalesce(resold_on, max(sale_date) OVER ()) - sale_date) // 365)::INT AS years_held
    FROM live_sales
),
steps AS (
    SELECT ptype, years_held,
        (sum(count(*)) OVER (PARTITION BY ptype ORDER BY years_held DESC))::BIGINT AS at_risk,
        count(resold_on) AS resold, count(*) - count(resold_on) AS censored
    FROM holdings GROUP BY ptype, years_held
)
SELECT *, product(1 - resold / at_risk) OVER (PARTITION BY ptype ORDER BY years_held) AS still_held
FROM steps
