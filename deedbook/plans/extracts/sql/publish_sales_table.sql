WITH @live_sales
SELECT tran_uid, property_id, price, sale_date, sale_year, ptype, old_new, duration, ppd_cat,
    @address_fields, outcode, has_property
FROM live_sales
