WITH @staged_sales, @keyed_properties,
batch AS (SELECT *, 2 AS min_outcode_length FROM staged_sales),
starts AS (FROM high_marks),
@known_by_postcode, @assigned_sales
@appended_sales
