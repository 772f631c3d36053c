WITH @recorded_sales
SELECT property_key, outcode, first_seq,
    greatest(last_number, 0) + row_number() OVER (PARTITION BY outcode ORDER BY first_seq)
        AS id_number,
    printf('%s-%04d', outcode, id_number) AS property_id
FROM (SELECT property_key, outcode, min(seq) AS first_seq FROM recorded_sales GROUP BY ALL)
LEFT JOIN id_counters USING (outcode)
