WITH @line_sales, @keyed_properties,
batch AS (
    SELECT *, 2 AS min_outcode_length
    FROM history_sales ANTI JOIN stored_transactions USING (tran_uid)
    QUALIFY seq = max(seq) OVER (PARTITION BY tran_uid)
),
known AS (FROM preferred_properties),
starts AS (FROM high_marks),
@assigned_sales
SELECT @transaction_fields, seq, property_key, property_id, is_new FROM assigned
