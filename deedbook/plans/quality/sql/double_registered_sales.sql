WITH @recorded_sales
SELECT property_key, sale_date, price, list_sort(list(DISTINCT tran_uid)) AS tran_uids,
    count(*) AS row_count, arg_min(tran_uid, seq) AS first_tran_uid
FROM recorded_sales WHERE sale_date IS NOT NULL AND price >= 1 AND tran_uid <> ''
GROUP BY ALL HAVING count(DISTINCT tran_uid) > 1
