WITH RECURSIVE moves AS (@postcode_changes),
successors AS (
    SELECT m.old_postcode AS postcode, m.new_postcode AS successor
    FROM moves m
    LEFT JOIN moves b ON b.old_postcode = m.new_postcode AND b.new_postcode = m.old_postcode
    WHERE m.property_count > coalesce(b.property_count, 0)
    QUALIFY row_number()
        OVER (PARTITION BY m.old_postcode ORDER BY m.property_count DESC, m.new_postcode) = 1
),
walks AS (
    SELECT postcode, successor AS reached, [postcode] AS visited FROM successors
    UNION ALL
    SELECT w.postcode, s.successor, list_append(visited, reached)
    FROM walks w JOIN successors s ON s.postcode = w.reached
    WHERE NOT list_contains(visited, reached)
)
SELECT postcode, successor, reached AS current_postcode, len(visited)::INT AS step_count
FROM successors
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT postcode FROM successors)) USING (postcode)
