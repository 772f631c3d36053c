WITH @line_sales, @keyed_properties,
batch AS (SELECT *, 0 AS min_outcode_length FROM monthly_sales WHERE district = 'BIRMINGHAM'),
starts AS (FROM id_counters),
@known_by_postcode, @assigned_sales
@appended_sales
