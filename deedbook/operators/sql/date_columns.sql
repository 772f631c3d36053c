CASE WHEN regexp_matches(date_tran, '^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
     THEN try_cast(left(date_tran, 10) AS DATE) END AS sale_date,
date_trunc('month', sale_date)::DATE AS sale_month,
year(sale_date)::INT AS sale_year
