WITH @recorded_sales
SELECT s.seq, s.postcode, count(d.seq) AS donor_count, count(DISTINCT d.outcode) AS outcode_count,
    if(outcode_count = 1, arg_max(d.postcode, d.seq), NULL) AS proposed_postcode,
    if(outcode_count = 1, arg_max(d.property_key, d.seq), NULL) AS proposed_key
FROM recorded_sales s
LEFT JOIN (FROM recorded_sales WHERE length(outcode) >= 2 AND paon <> '' AND street <> '') d
    USING (paon, saon, street, locality, town_city)
WHERE length(s.outcode) < 2
GROUP BY s.seq, s.postcode
