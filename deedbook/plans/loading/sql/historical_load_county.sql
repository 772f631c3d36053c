WITH @line_sales, @nothing_known,
batch AS (SELECT *, 0 AS min_outcode_length FROM history_sales WHERE county = 'WEST MIDLANDS'),
starts AS (FROM id_counters WHERE false),
@assigned_sales
SELECT seq, property_id, @transaction_fields, address.* FROM assigned
