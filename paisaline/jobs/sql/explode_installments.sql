-- One row per current loan and installment; NULL paid and bounce counts as zero.
WITH w AS (
    SELECT * FROM lending_events WHERE topic = 'lending.loan.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
), t AS (SELECT *, json_extract(payload, '$.state') AS st FROM w)
, x AS (SELECT t.*, unnest(json_extract(st, '$.installments[*]')) AS it FROM t)
SELECT aggregate_id AS loan_id, CAST(CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.installment_no')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.installment_no')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS INTEGER) AS installment_no,
       json_extract_string(payload, '$.customer_id') AS customer_id, json_extract_string(st, '$.lender_id') AS lender_id,
       json_extract_string(st, '$.product_code') AS product_code, json_extract_string(st, '$.status') AS loan_status,
       TRY_CAST(json_extract_string(it, '$.due_date') AS DATE) AS due_date, CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.principal_due_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.principal_due_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS principal_due_paise,
       CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.interest_due_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.interest_due_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS interest_due_paise, CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.emi_due_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.emi_due_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS emi_due_paise,
       coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.paid_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.paid_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END, 0) AS paid_paise, (TRY_CAST(json_extract_string(it, '$.fully_paid_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS fully_paid_at,
       CAST(coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.bounce_count')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.bounce_count')) AS DECIMAL(38, 6)), 0) AS BIGINT) END, 0) AS INTEGER) AS bounce_count,
       json_extract_string(it, '$.last_bounce_reason') AS last_bounce_reason
FROM x
