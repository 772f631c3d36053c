-- Both feeds, split into fields; `reason` is null for an accepted line.
split_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(raw_line, '(("([^"]|"")*"|[^,"]*),){15}("([^"]|"")*" *|[^,"]*)')
        THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,"]*)', 1)
        ] END AS f
    FROM (
        SELECT 'history' AS feed, seq, NULL::DATE AS file_month, raw_line FROM history_lines
        UNION ALL
        SELECT 'monthly', seq, file_month, raw_line FROM monthly_lines
    )
),
parsed_lines AS (
    SELECT feed, seq, file_month, raw_line, f[1] AS tran_uid,
        CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]{1,18} *') THEN f[2]::BIGINT END AS price,
        f[3] AS date_tran, f[4] AS postcode, f[5] AS ptype, f[6] AS old_new, f[7] AS duration,
        f[8] AS paon, f[9] AS saon, f[10] AS street, f[11] AS locality, f[12] AS town_city,
        f[13] AS district, f[14] AS county, f[15] AS ppd_cat, f[16] AS record_stat,
        CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
             WHEN f IS NULL THEN 'malformed'
             WHEN price IS NULL THEN 'bad_price' END AS reason
    FROM split_lines
)
