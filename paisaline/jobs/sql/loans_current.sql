-- Current loans: the winning event per loan (highest sequence, NULLs last, later load, smaller ID), typed.
WITH w AS (
    SELECT * FROM lending_events WHERE topic = 'lending.loan.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
), t AS (SELECT *, json_extract(payload, '$.state') AS st FROM w)
SELECT aggregate_id AS loan_id, sequence, json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(st, '$.lender_id') AS lender_id, json_extract_string(st, '$.product_code') AS product_code, json_extract_string(st, '$.status') AS status,
       CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.principal_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.principal_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS principal_paise, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.emi_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.emi_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS emi_paise,
       CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.outstanding_principal_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.outstanding_principal_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS outstanding_principal_paise,
       (TRY_CAST(json_extract_string(st, '$.disbursed_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS disbursed_at, (TRY_CAST(json_extract_string(st, '$.closed_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS closed_at,
       CAST(TRY_CAST(json_extract_string(st, '$.disbursed_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS disbursal_date, CAST(TRY_CAST(json_extract_string(st, '$.closed_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS closed_date,
       CAST(TRY_CAST(json_extract_string(st, '$.written_off_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS written_off_date, event_type AS last_event_type
FROM t
