WITH @line_sales,
versions AS (
    SELECT tran_uid, file_month, seq, CASE WHEN record_stat <> 'D'
        THEN struct_pack(price, date_tran, ptype, old_new, duration, ppd_cat) END AS later
    FROM (
        SELECT @transaction_fields, NULL::DATE AS file_month, doc_id AS seq FROM stored_transactions
        UNION ALL
        SELECT @transaction_fields, file_month, seq FROM monthly_sales
    )
),
steps AS (
    SELECT *, lag(later) OVER (PARTITION BY tran_uid ORDER BY file_month NULLS FIRST, seq) AS was
    FROM versions
)
SELECT seq, file_month, tran_uid,
    CASE WHEN was IS NOT DISTINCT FROM later THEN 'none' WHEN was IS NULL THEN 'inserted'
         WHEN later IS NULL THEN 'deleted' ELSE 'updated' END AS effect,
    concat_ws(',', if(was.price <> later.price, 'price', NULL),
        if(was.date_tran <> later.date_tran, 'date_tran', NULL),
        if(was.ptype <> later.ptype, 'ptype', NULL),
        if(was.old_new <> later.old_new, 'old_new', NULL),
        if(was.duration <> later.duration, 'duration', NULL),
        if(was.ppd_cat <> later.ppd_cat, 'ppd_cat', NULL)) AS changed_fields,
    was.price AS old_price, later.price AS new_price
FROM steps WHERE file_month IS NOT NULL
