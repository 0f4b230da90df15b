-- Partner lines in the standard record shape with exact paise, a line ID and a row hash.
WITH typed AS (
    SELECT md5(vendor || '|' || vendor_txn_id || '|' || upper(line_type)) AS partner_line_id,
           'lending' AS business_unit, vendor, TRY_CAST(txn_date AS DATE) AS business_date,
           upper(line_type) AS line_type, our_payment_ref AS payment_ref, vendor_txn_id AS vendor_ref,
           our_customer_id AS customer_id, our_loan_id AS entity_id,
           CASE WHEN regexp_full_match(amount_inr, '[+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN CAST(CAST(amount_inr AS DECIMAL(20, 2)) * 100 AS BIGINT) END AS amount_paise,
           upper(txn_status) AS vendor_status, TRY_CAST(snapshot_date AS DATE) AS snapshot_date
    FROM partner_lines
)
SELECT *, md5(concat_ws('|', coalesce(vendor_ref, ''), coalesce(line_type, ''), coalesce(payment_ref, ''),
                        coalesce(customer_id, ''), coalesce(entity_id, ''), coalesce(CAST(business_date AS VARCHAR), ''),
                        coalesce(CAST(amount_paise AS VARCHAR), ''), coalesce(vendor_status, ''))) AS row_hash
FROM typed
