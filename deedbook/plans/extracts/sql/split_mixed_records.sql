WITH documents AS (
    SELECT seq, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS d FROM mixed_lines
)
SELECT seq, 'property' AS kind, coalesce(d ->> 'PropertyID', '') AS property_id,
    coalesce(d ->> 'Postcode', '') AS postcode, d ->> 'PAON' AS paon,
    coalesce(d ->> 'SAON', '') AS saon, coalesce(d ->> 'Street', '') AS street,
    coalesce(d ->> 'Locality', '') AS locality, coalesce(d ->> 'TownCity', '') AS town_city,
    coalesce(d ->> 'District', '') AS district, coalesce(d ->> 'County', '') AS county
FROM documents WHERE (d ->> 'Tran_uid') IS NULL AND (d ->> 'PAON') IS NOT NULL
UNION ALL BY NAME
SELECT seq, 'transaction' AS kind, coalesce(d ->> 'PropertyID', '') AS property_id,
    d ->> 'Tran_uid' AS tran_uid,
    CASE WHEN json_type(d, 'Price') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(d ->> 'Price' AS BIGINT) END AS price,
    coalesce(d ->> 'Date_Tran', '') AS date_tran, coalesce(d ->> 'PType', '') AS ptype,
    coalesce(d ->> 'Old_New', '') AS old_new, coalesce(d ->> 'Duration', '') AS duration,
    coalesce(d ->> 'PPD_cat', '') AS ppd_cat, coalesce(d ->> 'Record_stat', '') AS record_stat
FROM documents WHERE (d ->> 'Tran_uid') IS NOT NULL
