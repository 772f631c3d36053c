WITH @country_update, @saved_counters
SELECT * FROM saved_counters
