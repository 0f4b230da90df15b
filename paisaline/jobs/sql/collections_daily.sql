-- Collections on installments due 2026-05-26..2026-06-30 by due day, lender and product, cancelled loans excluded.
WITH t AS (SELECT *, json_extract(payload, '$.state') AS st FROM lending_events WHERE topic = 'lending.loan.events'
    QUALIFY row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence DESC NULLS LAST, _loaded_at DESC, event_id) = 1
), inst AS (
    SELECT json_extract_string(st, '$.lender_id') AS lender_id, json_extract_string(st, '$.product_code') AS product_code, json_extract_string(st, '$.status') AS status,
           TRY_CAST(json_extract_string(it, '$.due_date') AS DATE) AS due_date, CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.emi_due_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.emi_due_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS emi,
           coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.paid_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.paid_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END, 0) AS paid, CAST(TRY_CAST(json_extract_string(it, '$.fully_paid_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS paid_day,
           coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.bounce_count')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(it, '$.bounce_count')) AS DECIMAL(38, 6)), 0) AS BIGINT) END, 0) AS bounces
    FROM (SELECT *, unnest(json_extract(st, '$.installments[*]')) AS it FROM t)
)
SELECT due_date, lender_id, product_code, count(*) AS installments_due, CAST(coalesce(sum(emi), 0) AS BIGINT) AS emi_due_paise,
       count(*) FILTER (WHERE paid_day <= due_date) AS paid_on_time_installments,
       CAST(coalesce(sum(emi) FILTER (WHERE paid_day <= due_date), 0) AS BIGINT) AS paid_on_time_paise,
       count(*) FILTER (WHERE paid_day <= DATE '2026-06-30') AS paid_by_measure_installments,
       CAST(coalesce(sum(CASE WHEN emi IS NOT NULL THEN least(paid, emi) END), 0) AS BIGINT) AS collected_paise,
       count(*) FILTER (WHERE bounces > 0) AS bounced_installments, DATE '2026-06-30' AS measured_on
FROM inst
WHERE due_date BETWEEN DATE '2026-05-26' AND DATE '2026-06-30' AND status IS DISTINCT FROM 'CANCELLED'
GROUP BY ALL
