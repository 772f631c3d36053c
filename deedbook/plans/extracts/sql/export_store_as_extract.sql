WITH @live_sales
SELECT doc_id, array_to_string([
    '"' || regexp_replace(replace(field, '"', '""'), '[\r\n]', ' ', 'g') || '"'
    FOR field IN [tran_uid, price::VARCHAR, date_tran, postcode, ptype, old_new, duration, paon,
        saon, street, locality, town_city, district, county, ppd_cat, record_stat]
], ',') AS raw_line
FROM located
