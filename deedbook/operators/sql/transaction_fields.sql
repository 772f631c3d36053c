tran_uid, price, date_tran, ptype, old_new, duration, ppd_cat, record_stat
