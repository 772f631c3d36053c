FROM (@clean_and_key_sales) WHERE length(outcode) >= 2
