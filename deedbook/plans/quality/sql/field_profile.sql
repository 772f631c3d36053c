WITH fields AS (
    SELECT unnest(['tran_uid', 'price', 'date_tran', 'postcode', 'ptype', 'old_new', 'duration',
        'paon', 'saon', 'street', 'locality', 'town_city', 'district', 'county', 'ppd_cat',
        'record_stat']) AS field_name
),
tallies AS (
    SELECT field_name, v, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (seq))::VARCHAR FROM sale_records)
        UNPIVOT INCLUDE NULLS (v FOR field_name IN (@transaction_fields, @address_fields))
    GROUP BY ALL
)
SELECT field_name, coalesce(max(n) FILTER (v IS NULL), 0) AS null_count,
    coalesce(max(n) FILTER (v = ''), 0) AS empty_count, count(*) FILTER (v <> '') AS distinct_count,
    coalesce(max(length(v)), 0)::INT AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v <> '') AS top_value,
    coalesce(max(n) FILTER (v <> ''), 0) AS top_count
FROM fields LEFT JOIN tallies USING (field_name) GROUP BY field_name
