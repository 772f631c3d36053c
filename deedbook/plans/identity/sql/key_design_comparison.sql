WITH @recorded_sales,
designs AS (
    SELECT unnest(['standard', 'full_postcode', 'no_paon', 'no_saon', 'no_street', 'no_locality',
        'no_outcode']) AS design
),
grouped AS (
    SELECT design, count(*) AS sales, count(DISTINCT nullif(postcode, '')) AS postcodes,
        count(DISTINCT nullif(ptype, '')) AS types
    FROM recorded_sales, designs
    GROUP BY design, if(design = 'no_paon', '', paon), if(design = 'no_saon', '', saon),
        if(design = 'no_street', '', street), if(design = 'no_locality', '', locality),
        if(design = 'no_outcode', '', if(design = 'full_postcode', postcode, outcode))
)
SELECT design, count(sales) AS group_count, count(*) FILTER (sales = 1) AS single_sale_groups,
    coalesce(max(sales), 0) AS largest_group,
    count(*) FILTER (postcodes > 1) AS mixed_postcode_groups,
    count(*) FILTER (types > 1) AS mixed_type_groups
FROM designs LEFT JOIN grouped USING (design) GROUP BY design
