-- The sales of `batch`, each with its ID from `known` or a new one numbered after `starts`.
new_keys AS (
    SELECT property_key, outcode, min(seq) AS first_seq,
        arg_max(struct_pack(@address_fields), seq) AS address
    FROM batch ANTI JOIN known USING (property_key)
    WHERE length(outcode) >= min_outcode_length
    GROUP BY ALL
),
new_properties AS (
    SELECT property_key, outcode, address,
        greatest(last_number, 0) + row_number() OVER (PARTITION BY outcode ORDER BY first_seq) AS n,
        printf('%s-%04d', outcode, n) AS property_id
    FROM new_keys LEFT JOIN starts USING (outcode)
),
assigned AS (
    SELECT b.*, coalesce(k.property_id, p.property_id) AS property_id,
        p.n IS NOT NULL AS is_new, p.n, p.address
    FROM batch b
    LEFT JOIN known k ON b.property_key = k.property_key
    LEFT JOIN new_properties p ON b.property_key = p.property_key
    WHERE k.property_id IS NOT NULL OR p.property_id IS NOT NULL
)
