-- Outbox rows routed to topic envelopes keyed by aggregate ID (the inner payload is compared separately).
SELECT id, 'lending.' || aggregatetype || '.events' AS topic, aggregateid AS key,
       json_extract_string(payload, '$.event_id') AS event_id, json_extract_string(payload, '$.event_type') AS event_type,
       json_extract_string(payload, '$.aggregate_id') AS aggregate_id,
       CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.sequence')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(payload, '$.sequence')) AS DECIMAL(38, 6)), 0) AS BIGINT) END AS sequence,
       json_extract_string(payload, '$.occurred_at') AS occurred_at
FROM outbox_rows
