WITH @current_properties,
folded AS (
    SELECT doc_id, property_id, property_key AS old_key, trim(regexp_replace(
        translate(COLUMNS('^(paon|saon|street|locality|postcode)$'),
                  'abcdefghijklmnopqrstuvwxyz.,', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '[ \t\xA0]+', ' ', 'g'), ' ')
    FROM (SELECT *, @key_columns FROM current_properties)
),
standard AS (
    SELECT *, @key_columns, @id_columns FROM (
        SELECT * REPLACE (
            coalesce(regexp_replace(street, '[^ ]*$', '') || MAP {
                'RD': 'ROAD', 'ST': 'STREET', 'LN': 'LANE', 'CL': 'CLOSE', 'AVE': 'AVENUE',
                'DR': 'DRIVE'}[split_part(street, ' ', -1)], street) AS street,
            CASE WHEN split_part(saon, ' ', 1) = 'APARTMENT' THEN 'FLAT' || saon[10:]
                 ELSE saon END AS saon,
            CASE WHEN postcode NOT LIKE '% %' AND length(postcode) BETWEEN 5 AND 7
                 THEN postcode[:-4] || ' ' || postcode[-3:] ELSE postcode END AS postcode)
        FROM folded
    )
),
mapped AS (
    SELECT property_id AS old_property_id, old_key, property_key AS standard_key,
        first(property_id) OVER (
            PARTITION BY property_key
            ORDER BY id_prefix IS DISTINCT FROM outcode, id_number DESC NULLS LAST, doc_id DESC
        ) AS property_id
    FROM standard
)
SELECT *, property_id <> old_property_id AS is_retired, sum(
        (SELECT count(*) FROM stored_transactions t WHERE t.property_id = old_property_id)
    ) OVER (PARTITION BY property_id)::BIGINT AS transaction_count
FROM mapped
