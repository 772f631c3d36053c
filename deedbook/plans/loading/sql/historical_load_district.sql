WITH @line_sales, @nothing_known,
batch AS (SELECT *, 2 AS min_outcode_length FROM history_sales WHERE district = 'BIRMINGHAM'),
starts AS (FROM id_counters),
@assigned_sales
SELECT property_id, address.*, sale_count, max(n) OVER (PARTITION BY outcode) AS last_number
FROM (SELECT property_id, address, outcode, n, count(*) AS sale_count FROM assigned GROUP BY ALL)
