WITH @line_sales
SELECT tran_uid,
    CASE WHEN s.doc_id IS NULL THEN 'only_in_extract' WHEN e.seq IS NULL THEN 'only_in_store'
         ELSE 'changed' END AS difference,
    concat_ws(',', if(e.price <> s.price, 'price', NULL),
        if(e.date_tran <> s.date_tran, 'date_tran', NULL), if(e.ptype <> s.ptype, 'ptype', NULL),
        if(e.old_new <> s.old_new, 'old_new', NULL), if(e.duration <> s.duration, 'duration', NULL),
        if(e.ppd_cat <> s.ppd_cat, 'ppd_cat', NULL),
        if(e.record_stat <> s.record_stat, 'record_stat', NULL)) AS changed_fields,
    e.price AS extract_price, s.price AS stored_price
FROM (FROM history_sales QUALIFY seq = max(seq) OVER (PARTITION BY tran_uid)) e
FULL JOIN (FROM stored_transactions QUALIFY doc_id = max(doc_id) OVER (PARTITION BY tran_uid)) s
    USING (tran_uid)
WHERE difference <> 'changed' OR changed_fields <> ''
