WITH @country_update
@appended_sales
