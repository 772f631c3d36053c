WITH @recorded_sales
SELECT *, sale_count / sum(sale_count) OVER (PARTITION BY district) AS district_share
FROM (
    SELECT district,
        concat_ws(',', if(paon = '', 'paon', NULL), if(saon = '', 'saon', NULL),
            if(street = '', 'street', NULL), if(locality = '', 'locality', NULL),
            if(outcode = '', 'outcode', NULL)) AS missing_parts,
        count(*) AS sale_count, count(DISTINCT property_key) AS property_count
    FROM recorded_sales GROUP BY ALL
)
