WITH @line_sales
SELECT seq, file_month, property_key AS key, {
    'Tran_uid': tran_uid, 'Price': price, 'Date_tran': date_tran, 'Postcode': postcode,
    'PType': ptype, 'Old_New': old_new, 'Duration': duration, 'Town_City': town_city,
    'District': district, 'County': county, 'PPD_cat': ppd_cat, 'Record_stat': record_stat
} AS value
FROM monthly_sales
