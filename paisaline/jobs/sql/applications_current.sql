-- Current loan applications by the same ordering guard, with the India submission date.
WITH w AS (
    SELECT * FROM lending_events WHERE topic = 'lending.loan_application.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
), t AS (SELECT *, json_extract(payload, '$.state') AS st FROM w)
SELECT aggregate_id AS application_id, sequence, json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(st, '$.product_code') AS product_code, json_extract_string(st, '$.channel') AS channel, json_extract_string(st, '$.lender_id') AS lender_id,
       json_extract_string(st, '$.status') AS status, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.requested_amount_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.requested_amount_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS requested_amount_paise,
       CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.approved_amount_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.approved_amount_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS approved_amount_paise, (TRY_CAST(json_extract_string(st, '$.submitted_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS submitted_at,
       (TRY_CAST(json_extract_string(st, '$.disbursed_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS disbursed_at, CAST(TRY_CAST(json_extract_string(st, '$.submitted_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS submitted_date, json_extract_string(st, '$.loan_id') AS loan_id
FROM t
