WITH @recorded_sales
SELECT seq, field_name, bad_value
FROM recorded_sales, LATERAL (VALUES
    ('tran_uid', tran_uid, tran_uid <> ''),
    ('price', coalesce(price::VARCHAR, ''), price >= 1),
    ('date_tran', date_tran, sale_date IS NOT NULL),
    ('postcode', postcode, regexp_full_match(postcode, '[A-Z]{1,2}[0-9]{1,2}[A-Z]? [0-9][A-Z]{2}')),
    ('ptype', ptype, ptype IN ('D', 'S', 'T', 'F', 'O')),
    ('old_new', old_new, old_new IN ('Y', 'N')),
    ('duration', duration, duration IN ('F', 'L', 'U')),
    ('ppd_cat', ppd_cat, ppd_cat IN ('A', 'B')),
    ('record_stat', record_stat, record_stat IN ('A', 'C', 'D'))
) checks (field_name, bad_value, passes)
WHERE passes IS NOT TRUE
