@line_sales, @keyed_properties,
batch AS (SELECT *, 2 AS min_outcode_length FROM monthly_sales),
known AS (FROM preferred_properties),
starts AS (FROM high_marks),
@assigned_sales
