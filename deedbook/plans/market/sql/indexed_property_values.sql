WITH @live_sales,
priced AS (
    SELECT *, median(price) OVER (PARTITION BY county, sale_year) AS typical FROM live_sales
)
SELECT property_id, county, sale_date AS last_date, price AS last_price,
    max(sale_year) OVER (PARTITION BY county) AS value_year,
    price * arg_max(typical, sale_year) OVER (PARTITION BY county) / typical AS estimated_value
FROM priced
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY sale_date DESC, doc_id DESC) = 1
