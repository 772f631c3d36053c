-- The accepted lines of each feed as cleaned and keyed sales.
@parsed_lines,
cleaned_lines AS (
    SELECT *, @key_columns, @date_columns
    FROM (SELECT feed, seq, file_month, raw_line, reason, @cleaned_fields FROM parsed_lines)
),
history_sales AS (FROM cleaned_lines WHERE feed = 'history' AND reason IS NULL),
monthly_sales AS (FROM cleaned_lines WHERE feed = 'monthly' AND reason IS NULL)
