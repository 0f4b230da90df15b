-- Newest load per raw event table, its age in whole minutes at 2026-06-30 20:30 UTC, and the alert level.
WITH newest AS (
    SELECT 'lending_events' AS table_name, max(_loaded_at) AS newest FROM lending_events
    UNION ALL
    SELECT 'unit_events', max(_loaded_at) FROM unit_events
)
SELECT table_name, newest,
       CAST(floor((epoch_us(TIMESTAMP '2026-06-30 20:30:00') - epoch_us(newest)) / 60000000.0) AS BIGINT) AS age_minutes,
       CASE WHEN floor((epoch_us(TIMESTAMP '2026-06-30 20:30:00') - epoch_us(newest)) / 60000000.0) > 60 THEN 'error'
            WHEN floor((epoch_us(TIMESTAMP '2026-06-30 20:30:00') - epoch_us(newest)) / 60000000.0) > 30 THEN 'warn'
            ELSE 'ok' END AS level
FROM newest
