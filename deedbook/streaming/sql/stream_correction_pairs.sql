WITH @line_sales
SELECT a.seq AS added_seq, c.seq AS correction_seq, tran_uid, c.record_stat,
    datediff('month', a.file_month, c.file_month)::INT AS months_between,
    a.price AS added_price, c.price AS corrected_price
FROM monthly_sales a JOIN monthly_sales c USING (tran_uid)
WHERE tran_uid <> '' AND a.record_stat = 'A' AND c.record_stat IN ('C', 'D')
    AND months_between BETWEEN 0 AND 3
