-- The 16 fields after cleaning.
trim(coalesce(tran_uid, ''), '"') AS tran_uid,
price,
trim(coalesce(date_tran, ''), '"') AS date_tran,
trim(coalesce(postcode, ''), '"') AS postcode,
trim(coalesce(ptype, ''), '"') AS ptype,
trim(coalesce(old_new, ''), '"') AS old_new,
trim(coalesce(duration, ''), '"') AS duration,
replace(trim(coalesce(paon, ''), '"'), ',', '') AS paon,
replace(trim(coalesce(saon, ''), '"'), ',', '') AS saon,
replace(trim(coalesce(street, ''), '"'), ',', '') AS street,
replace(trim(coalesce(locality, ''), '"'), ',', '') AS locality,
replace(trim(coalesce(town_city, ''), '"'), ',', '') AS town_city,
trim(coalesce(district, ''), '"') AS district,
trim(coalesce(county, ''), '"') AS county,
trim(coalesce(ppd_cat, ''), '"') AS ppd_cat,
trim(coalesce(record_stat, ''), '"') AS record_stat
