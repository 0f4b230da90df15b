-- Staged envelopes: UTC event time, extracted customer, lender, amount, ref and installment; objects as JSON text.
SELECT topic, event_id, event_type, aggregate_id, sequence,
       TRY_CAST(occurred_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time_utc, _loaded_at AS loaded_at, kafka_offset,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.state.lender_id') AS lender_id,
       CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.data.amount_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(payload, '$.data.amount_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS amount_paise,
       json_extract_string(payload, '$.data.payment_ref') AS payment_ref,
       CAST(CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.data.installment_no')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(payload, '$.data.installment_no')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS INTEGER) AS installment_no
FROM lending_events
