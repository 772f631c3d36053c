WITH @parsed_lines
SELECT * EXCLUDE (feed, file_month, raw_line, reason)
FROM parsed_lines WHERE feed = 'history' AND reason IS NULL
