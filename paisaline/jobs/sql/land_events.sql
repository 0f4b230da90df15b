-- Broker records of lending topics once per (topic, partition, offset), with India ingest date and hour.
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, event_id,
       CAST(kafka_ts + INTERVAL 330 MINUTE AS DATE) AS ingest_date,
       CAST(hour(kafka_ts + INTERVAL 330 MINUTE) AS INTEGER) AS ingest_hour
FROM lending_events
WHERE regexp_full_match(topic, 'lending\..*\.events')
