WITH @parsed_lines
SELECT DISTINCT @cleaned_fields FROM parsed_lines WHERE feed = 'monthly' AND reason IS NULL
