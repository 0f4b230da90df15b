-- Money movements without an amount (none survive staging) and active current loans without a customer.
WITH loans AS (
    SELECT aggregate_id AS loan_id, json_extract_string(payload, '$.customer_id') AS customer_id,
           json_extract_string(payload, '$.state.status') AS status
    FROM lending_events WHERE topic = 'lending.loan.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
)
SELECT 'active_loan_customer' AS "check", loan_id AS row_key FROM loans WHERE status = 'ACTIVE' AND customer_id IS NULL
