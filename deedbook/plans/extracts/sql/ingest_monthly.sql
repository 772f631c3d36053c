WITH @parsed_lines
SELECT * EXCLUDE (feed, raw_line, reason)
FROM parsed_lines WHERE feed = 'monthly' AND reason IS NULL
