current_properties AS (
    FROM stored_properties QUALIFY doc_id = max(doc_id) OVER (PARTITION BY property_id)
)
