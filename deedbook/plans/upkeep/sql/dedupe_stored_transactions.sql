SELECT max(doc_id) AS doc_id, property_id, @transaction_fields, count(*) AS copy_count
FROM stored_transactions GROUP BY ALL
