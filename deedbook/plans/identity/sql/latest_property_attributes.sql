WITH @recorded_sales
SELECT property_key, seq, sale_date, postcode, town_city, district, county,
    [postcode, town_city, district, county]
        <> arg_max([postcode, town_city, district, county], seq) OVER (PARTITION BY property_key)
        AS differs_from_last
FROM recorded_sales
QUALIFY row_number()
    OVER (PARTITION BY property_key ORDER BY sale_date DESC NULLS LAST, seq DESC) = 1
