-- First copy of each loan event loaded since 2026-06-29, unless stored history holds it loaded within 8 days of 2026-06-30 20:30.
WITH firsts AS (
    SELECT *, _loaded_at >= TIMESTAMP '2026-06-29 00:00:00' AS in_batch
    FROM lending_events WHERE topic = 'lending.loan.events'
), hist AS (
    SELECT * FROM firsts WHERE NOT in_batch
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at, kafka_offset, _file_name, _file_row) = 1
), bat AS (
    SELECT * FROM firsts WHERE in_batch
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at, kafka_offset, _file_name, _file_row) = 1
)
SELECT event_id, event_type, aggregate_id AS loan_id, sequence,
       TRY_CAST(occurred_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_time_utc, _loaded_at AS loaded_at, kafka_offset,
       CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.data.amount_paise')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(payload, '$.data.amount_paise')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS amount_paise,
       json_extract_string(payload, '$.data.payment_ref') AS payment_ref
FROM bat
WHERE event_id NOT IN (SELECT event_id FROM hist WHERE _loaded_at >= TIMESTAMP '2026-06-30 20:30:00' - INTERVAL 8 DAY)
