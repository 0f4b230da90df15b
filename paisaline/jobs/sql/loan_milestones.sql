-- First dates at DPD 1, 31, 61, 91 and first-payment default per loan, from the schedule alone.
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
)
SELECT l.loan_id, l.lender_id, l.product_code, date_trunc('month', l.disbursal_date)::DATE AS cohort_month,
       l.principal_paise, l.status, coalesce(l.status = 'CANCELLED', false) AS is_cancelled_cooling_off,
       min(i.due_date) AS first_due_date,
       min(CASE WHEN i.paid_at IS NULL OR i.paid_day > i.due_date THEN i.due_date END) AS first_dpd1_date,
       min(CASE WHEN i.paid_at IS NULL OR i.paid_day > i.due_date + 30 THEN i.due_date + 30 END) AS first_dpd31_date,
       min(CASE WHEN i.paid_at IS NULL OR i.paid_day > i.due_date + 60 THEN i.due_date + 60 END) AS first_dpd61_date,
       min(CASE WHEN i.paid_at IS NULL OR i.paid_day > i.due_date + 90 THEN i.due_date + 90 END) AS first_dpd91_date,
       min(CASE WHEN i.installment_no = 1 AND (i.paid_at IS NULL OR i.paid_day > i.due_date + 30) THEN i.due_date + 30 END) AS fpd30_date
FROM loans l JOIN inst i USING (loan_id)
GROUP BY ALL
