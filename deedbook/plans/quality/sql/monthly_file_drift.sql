WITH @line_sales,
watched AS (
    UNPIVOT (
        SELECT file_month, ptype, old_new, duration, ppd_cat, record_stat, county, (
            SELECT coalesce(max(1::BIGINT << n), 0) FROM range(62) r(n) WHERE 1::BIGINT << n <= price
        )::VARCHAR AS price_band
        FROM monthly_sales
    ) ON COLUMNS(* EXCLUDE file_month) INTO NAME field_name VALUE field_value
),
mixes AS (
    SELECT f.file_month, field_name, field_value,
        count(*) FILTER (w.file_month = f.file_month) AS here,
        count(*) FILTER (w.file_month < f.file_month) AS earlier
    FROM (SELECT DISTINCT file_month FROM watched) f JOIN watched w ON w.file_month <= f.file_month
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(here / sum(here) OVER field - earlier / sum(earlier) OVER field) AS gap
    FROM mixes WINDOW field AS (PARTITION BY file_month, field_name)
)
SELECT file_month, field_name, sum(here)::BIGINT AS sale_count,
    sum(earlier)::BIGINT AS earlier_count, sum(gap) / 2 AS distance,
    sum(if(earlier = 0, here, 0))::BIGINT AS unseen_sales
FROM gaps GROUP BY ALL HAVING earlier_count > 0
