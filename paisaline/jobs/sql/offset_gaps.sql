-- Maximal runs of missing broker offsets per topic and partition.
WITH offsets AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset
    FROM (SELECT topic, kafka_partition, kafka_offset FROM lending_events
          UNION ALL SELECT topic, kafka_partition, kafka_offset FROM unit_events)
    WHERE kafka_offset IS NOT NULL
), nxt AS (
    SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS next_offset
    FROM offsets
)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - kafka_offset - 1 AS missing
FROM nxt
WHERE next_offset - kafka_offset > 1
