@line_sales, @nothing_known,
batch AS (SELECT *, 2 AS min_outcode_length FROM history_sales),
starts AS (FROM id_counters WHERE false),
@assigned_sales
