postcode, paon, saon, street, locality, town_city, district, county
