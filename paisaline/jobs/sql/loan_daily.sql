-- Loan-day fact for 2026-06-30 from the schedule, sticky NPA from 2026-06-29 (itself with no earlier day).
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
), prev AS (
    SELECT l.loan_id, l.customer_id, l.lender_id, l.product_code, l.disbursal_date, l.principal_paise,
           coalesce(sum(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-29') THEN coalesce(i.principal, 0) END), 0) AS pos_paise,
           coalesce(sum(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-29') AND i.due_date <= DATE '2026-06-29' THEN coalesce(CASE WHEN i.paid_at IS NOT NULL THEN i.emi
                                                          ELSE i.emi - least(coalesce(i.paid, 0), i.emi) END, 0) END), 0) AS overdue_paise,
           count(*) FILTER (WHERE (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-29') AND i.due_date <= DATE '2026-06-29') AS installments_overdue,
           min(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-29') AND i.due_date <= DATE '2026-06-29' THEN i.due_date END) AS oldest_overdue_due_date,
           CAST(coalesce(DATE '2026-06-29' - min(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-29') AND i.due_date <= DATE '2026-06-29' THEN i.due_date END) + 1, 0) AS INTEGER) AS dpd
    FROM loans l JOIN inst i USING (loan_id)
    WHERE l.disbursal_date <= DATE '2026-06-29' AND (l.closed_date IS NULL OR l.closed_date > DATE '2026-06-29')
      AND (l.written_off_date IS NULL OR l.written_off_date > DATE '2026-06-29')
    GROUP BY ALL
), cur AS (
    SELECT l.loan_id, l.customer_id, l.lender_id, l.product_code, l.disbursal_date, l.principal_paise,
           coalesce(sum(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-30') THEN coalesce(i.principal, 0) END), 0) AS pos_paise,
           coalesce(sum(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-30') AND i.due_date <= DATE '2026-06-30' THEN coalesce(CASE WHEN i.paid_at IS NOT NULL THEN i.emi
                                                          ELSE i.emi - least(coalesce(i.paid, 0), i.emi) END, 0) END), 0) AS overdue_paise,
           count(*) FILTER (WHERE (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-30') AND i.due_date <= DATE '2026-06-30') AS installments_overdue,
           min(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-30') AND i.due_date <= DATE '2026-06-30' THEN i.due_date END) AS oldest_overdue_due_date,
           CAST(coalesce(DATE '2026-06-30' - min(CASE WHEN (i.paid_day IS NULL OR i.paid_day > DATE '2026-06-30') AND i.due_date <= DATE '2026-06-30' THEN i.due_date END) + 1, 0) AS INTEGER) AS dpd
    FROM loans l JOIN inst i USING (loan_id)
    WHERE l.disbursal_date <= DATE '2026-06-30' AND (l.closed_date IS NULL OR l.closed_date > DATE '2026-06-30')
      AND (l.written_off_date IS NULL OR l.written_off_date > DATE '2026-06-30')
    GROUP BY ALL
), fact AS (
    SELECT c.*, coalesce(c.dpd > 90 OR (p.dpd > 90 AND c.overdue_paise > 0), false) AS is_npa,
           p.dpd > 90 AS prev_npa
    FROM cur c LEFT JOIN prev p USING (loan_id)
)
SELECT DATE '2026-06-30' AS as_of_date, loan_id, customer_id, lender_id, product_code, disbursal_date,
       date_trunc('month', disbursal_date)::DATE AS cohort_month,
       CAST((year(DATE '2026-06-30') * 12 + month(DATE '2026-06-30')) - (year(disbursal_date) * 12 + month(disbursal_date)) AS INTEGER) AS mob,
       principal_paise, pos_paise, overdue_paise, installments_overdue, oldest_overdue_due_date, dpd,
       CASE WHEN is_npa THEN 'NPA' WHEN dpd = 0 THEN 'CURRENT' WHEN dpd <= 30 THEN 'SMA_0' WHEN dpd <= 60 THEN 'SMA_1'
            WHEN dpd <= 90 THEN 'SMA_2' ELSE 'NPA' END AS dpd_bucket,
       is_npa, CASE WHEN is_npa THEN CASE WHEN prev_npa THEN DATE '2026-06-29' ELSE DATE '2026-06-30' END END AS npa_since_date
FROM fact
