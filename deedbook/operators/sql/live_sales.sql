-- Transactions with their addresses, and the live ones among them.
@current_properties,
located AS (
    SELECT t.*, coalesce(COLUMNS(p.* EXCLUDE (doc_id, property_id)), ''),
        p.doc_id IS NOT NULL AS has_property
    FROM stored_transactions t LEFT JOIN current_properties p ON t.property_id = p.property_id
),
live_sales AS (
    SELECT *, split_part(postcode, ' ', 1) AS outcode, @date_columns
    FROM (FROM located QUALIFY doc_id = max(doc_id) OVER (PARTITION BY tran_uid))
    WHERE record_stat <> 'D' AND price >= 1 AND sale_date IS NOT NULL
)
