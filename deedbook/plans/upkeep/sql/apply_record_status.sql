WITH @line_sales, @keyed_properties,
versions AS (
    SELECT @transaction_fields, NULL::DATE AS file_month, property_id, doc_id AS n
    FROM stored_transactions
    UNION ALL
    SELECT @transaction_fields, file_month, property_id, seq
    FROM monthly_sales LEFT JOIN preferred_properties USING (property_key)
)
SELECT * EXCLUDE (n) FROM versions
QUALIFY row_number() OVER (PARTITION BY tran_uid ORDER BY file_month DESC NULLS LAST, n DESC) = 1
    AND record_stat <> 'D'
