split_part(postcode, ' ', 1) AS outcode,
concat_ws(',', paon, saon, street, locality, split_part(postcode, ' ', 1)) AS property_key
