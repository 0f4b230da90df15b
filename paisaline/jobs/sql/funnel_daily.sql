-- Application funnel of submissions 2026-05-31..2026-06-30 by day, product and channel (current states).
WITH t AS (SELECT *, json_extract(payload, '$.state') AS st FROM lending_events WHERE topic = 'lending.loan_application.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
), a AS (
    SELECT json_extract_string(st, '$.product_code') AS product_code, json_extract_string(st, '$.channel') AS channel, json_extract_string(st, '$.status') AS status,
           CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.requested_amount_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.requested_amount_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS requested, CASE WHEN regexp_full_match(trim(json_extract_string(st, '$.approved_amount_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(st, '$.approved_amount_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS approved,
           (TRY_CAST(json_extract_string(st, '$.submitted_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS submitted_at, (TRY_CAST(json_extract_string(st, '$.accepted_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS accepted_at, (TRY_CAST(json_extract_string(st, '$.disbursed_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS disbursed_at,
           CAST(TRY_CAST(json_extract_string(st, '$.submitted_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS submitted_date
    FROM t
)
SELECT submitted_date, product_code, channel, count(*) AS applications,
       count(*) FILTER (WHERE approved IS NOT NULL) AS approved, count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE accepted_at IS NOT NULL) AS accepted, count(*) FILTER (WHERE disbursed_at IS NOT NULL) AS disbursed,
       count(*) FILTER (WHERE status IN ('CANCELLED', 'EXPIRED')) AS dropped,
       CAST(coalesce(sum(requested), 0) AS BIGINT) AS requested_amount_paise,
       CAST(coalesce(sum(approved), 0) AS BIGINT) AS approved_amount_paise,
       CAST(coalesce(sum(CASE WHEN disbursed_at IS NOT NULL THEN
            (epoch(date_trunc('minute', disbursed_at)) - epoch(date_trunc('minute', submitted_at))) / 60 END), 0) AS BIGINT)
           AS sum_minutes_submit_to_disburse,
       DATE '2026-06-30' AS measured_on
FROM a
WHERE submitted_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
GROUP BY ALL
