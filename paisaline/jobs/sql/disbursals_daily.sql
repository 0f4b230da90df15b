-- Disbursals of 2026-06-23..2026-06-30 by day, lender, product and channel, cancellations included.
WITH loans AS (
    SELECT json_extract_string(st, '$.application_id') AS application_id, json_extract_string(st, '$.lender_id') AS lender_id, json_extract_string(st, '$.product_code') AS product_code,
           json_extract_string(st, '$.status') AS status, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.principal_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.principal_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS principal, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.processing_fee_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.processing_fee_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS fee,
           CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.net_disbursed_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.net_disbursed_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS net, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.tenure_months')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.tenure_months')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS tenure, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.interest_rate_bps')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.interest_rate_bps')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS rate,
           CAST(TRY_CAST(json_extract_string(st, '$.disbursed_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS disbursal_date
    FROM (SELECT *, json_extract(payload, '$.state') AS st FROM lending_events WHERE topic = 'lending.loan.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1)
), apps AS (
    SELECT aggregate_id AS application_id, json_extract_string(st, '$.channel') AS channel FROM (SELECT *, json_extract(payload, '$.state') AS st FROM lending_events WHERE topic = 'lending.loan_application.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1)
)
SELECT l.disbursal_date, l.lender_id, l.product_code, coalesce(a.channel, 'UNKNOWN') AS channel,
       count(*) AS loans_disbursed, CAST(sum(principal) AS BIGINT) AS principal_paise,
       CAST(sum(fee) AS BIGINT) AS processing_fee_paise, CAST(sum(net) AS BIGINT) AS net_disbursed_paise,
       CAST(sum(tenure) AS BIGINT) AS sum_tenure_months,
       CAST(sum(CAST(rate AS DECIMAL(38, 0)) * CAST(principal AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS sum_rate_bps_x_principal_paise,
       count(*) FILTER (WHERE status = 'CANCELLED') AS loans_cancelled_cooling_off,
       CAST(coalesce(sum(principal) FILTER (WHERE status = 'CANCELLED'), 0) AS BIGINT) AS principal_cancelled_paise
FROM loans l LEFT JOIN apps a USING (application_id)
WHERE l.disbursal_date BETWEEN DATE '2026-06-23' AND DATE '2026-06-30'
GROUP BY ALL
