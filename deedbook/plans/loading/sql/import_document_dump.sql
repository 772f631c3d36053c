WITH routed AS (@split_mixed_records)
SELECT id_prefix AS outcode, max(id_number) AS last_number,
    count(*) FILTER (kind = 'property') AS property_count,
    count(*) FILTER (kind = 'transaction') AS transaction_count
FROM (SELECT kind, @id_columns FROM routed WHERE kind = 'property' OR price IS NOT NULL)
WHERE id_number IS NOT NULL
GROUP BY ALL
