-- Records that cannot be processed, with the first reason that applies.
WITH r AS (
    SELECT * FROM lending_events UNION ALL SELECT * FROM unit_events
), c AS (
    SELECT *, CASE WHEN NOT json_valid(payload) THEN 'bad_json'
                   WHEN json_type(payload, '$.state') IS DISTINCT FROM 'OBJECT' THEN 'no_state'
                   WHEN event_id IS NULL OR event_id = '' THEN 'no_event_id'
                   WHEN sequence IS NULL THEN 'no_sequence' END AS reason
    FROM r
)
SELECT topic, kafka_partition, kafka_offset, _file_name, _file_row, reason FROM c WHERE reason IS NOT NULL
