WITH @line_sales, @keyed_properties
SELECT property_key, coalesce(uids, []) AS tran_uids, coalesce(ids, []) AS property_ids,
    CASE WHEN ids IS NULL THEN 'batch_only' WHEN uids IS NULL THEN 'store_only' ELSE 'both' END
        AS side
FROM (SELECT property_key, list(tran_uid ORDER BY seq) AS uids FROM monthly_sales GROUP BY ALL)
FULL JOIN (
    SELECT property_key, list(property_id ORDER BY doc_id) AS ids FROM keyed_properties GROUP BY ALL
) USING (property_key)
