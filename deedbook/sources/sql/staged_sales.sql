envelopes AS (
    SELECT seq, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document,
        (document ->> 'key') AS property_key, string_split(property_key, ',') AS parts,
        json_extract(document, 'value') AS v
    FROM staged_lines
),
staged_sales AS (
    SELECT seq, coalesce(v ->> 'Tran_uid', '') AS tran_uid,
        CASE WHEN json_type(v, 'Price') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(v ->> 'Price' AS BIGINT) END AS price,
        coalesce(v ->> 'Date_tran', '') AS date_tran, coalesce(v ->> 'Postcode', '') AS postcode,
        coalesce(v ->> 'PType', '') AS ptype, coalesce(v ->> 'Old_New', '') AS old_new,
        coalesce(v ->> 'Duration', '') AS duration,
        parts[1] AS paon, parts[2] AS saon, parts[3] AS street, parts[4] AS locality,
        coalesce(v ->> 'Town_City', '') AS town_city, coalesce(v ->> 'District', '') AS district,
        coalesce(v ->> 'County', '') AS county, coalesce(v ->> 'PPD_cat', '') AS ppd_cat,
        coalesce(v ->> 'Record_stat', '') AS record_stat, parts[5] AS outcode, property_key
    FROM envelopes
    WHERE len(parts) = 5 AND price IS NOT NULL
)
