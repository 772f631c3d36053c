WITH @line_sales
SELECT feed, seq, file_month, coalesce(reason, 'short_outcode') AS reason, raw_line
FROM cleaned_lines l WHERE l.reason IS NOT NULL OR length(outcode) < 2
