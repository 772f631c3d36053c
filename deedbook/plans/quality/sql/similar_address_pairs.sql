WITH @current_properties,
addresses AS (FROM current_properties WHERE postcode <> '' AND paon <> '' AND street <> ''),
pairs AS (
    SELECT a.property_id AS left_id, b.property_id AS right_id, postcode,
        a.street AS left_street, b.street AS right_street,
        list_distinct(string_split(a.street || b.street, '')) AS letters
    FROM addresses a JOIN addresses b USING (postcode, paon, saon)
    WHERE a.property_id < b.property_id AND a.street <> b.street
)
-- levenshtein counts bytes, so each code point is first replaced by a one-byte stand-in.
SELECT * EXCLUDE (letters), levenshtein(
    array_to_string([chr(list_position(letters, c)) FOR c IN string_split(left_street, '')], ''),
    array_to_string([chr(list_position(letters, c)) FOR c IN string_split(right_street, '')], '')
)::INT AS edit_distance
FROM pairs WHERE edit_distance <= 2
