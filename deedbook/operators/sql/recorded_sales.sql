recorded_sales AS (
    SELECT *, @key_columns, @date_columns FROM (SELECT seq, @cleaned_fields FROM sale_records)
)
