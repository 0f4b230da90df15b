-- Per customer: active loans, their outstanding principal, earliest unpaid due date and the amount due on it.
WITH w AS (
    SELECT * FROM lending_events WHERE topic = 'lending.loan.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
), t AS (SELECT *, json_extract(payload, '$.state') AS st FROM w
), loans AS (
    SELECT aggregate_id AS loan_id, json_extract_string(payload, '$.customer_id') AS customer_id,
           json_extract_string(st, '$.lender_id') AS lender_id, json_extract_string(st, '$.product_code') AS product_code, json_extract_string(st, '$.status') AS status,
           CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.principal_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.principal_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS principal_paise, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.outstanding_principal_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.outstanding_principal_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS outstanding_principal_paise,
           CAST(TRY_CAST(json_extract_string(st, '$.disbursed_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS disbursal_date, CAST(TRY_CAST(json_extract_string(st, '$.closed_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS closed_date,
           CAST(TRY_CAST(json_extract_string(st, '$.written_off_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS written_off_date, st
    FROM t
), inst AS (
    SELECT loan_id, TRY_CAST(json_extract_string(it, '$.due_date') AS DATE) AS due_date, CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.principal_due_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.principal_due_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS principal,
           CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.emi_due_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.emi_due_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS emi, CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.paid_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.paid_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS paid,
           TRY_CAST(json_extract_string(it, '$.fully_paid_at') AS TIMESTAMPTZ) AS paid_at, CAST(TRY_CAST(json_extract_string(it, '$.fully_paid_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS paid_day,
           CAST(CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.installment_no')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.installment_no')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS INTEGER) AS installment_no
    FROM (SELECT loan_id, unnest(json_extract(st, '$.installments[*]')) AS it FROM loans)
), active AS (
    SELECT * FROM loans WHERE customer_id IS NOT NULL
), open_inst AS (
    SELECT a.customer_id, i.due_date, coalesce(i.emi - coalesce(i.paid, 0), 0) AS owed
    FROM active a JOIN inst i USING (loan_id)
    WHERE a.status = 'ACTIVE' AND i.paid_at IS NULL AND i.due_date IS NOT NULL
), earliest AS (
    SELECT customer_id, min(due_date) AS earliest_unpaid_due_date FROM open_inst GROUP BY customer_id
), owed AS (
    SELECT e.customer_id, e.earliest_unpaid_due_date, CAST(sum(o.owed) AS BIGINT) AS amount_due_on_earliest_paise
    FROM earliest e JOIN open_inst o ON o.customer_id = e.customer_id AND o.due_date = e.earliest_unpaid_due_date
    GROUP BY ALL
), per_customer AS (
    SELECT customer_id, count(*) FILTER (WHERE status = 'ACTIVE') AS active_loans,
           CAST(coalesce(sum(CASE WHEN status = 'ACTIVE' THEN outstanding_principal_paise END), 0) AS BIGINT) AS total_outstanding_principal_paise
    FROM active GROUP BY customer_id
)
SELECT p.customer_id, p.active_loans, p.total_outstanding_principal_paise, o.earliest_unpaid_due_date,
       o.amount_due_on_earliest_paise
FROM per_customer p LEFT JOIN owed o USING (customer_id)
