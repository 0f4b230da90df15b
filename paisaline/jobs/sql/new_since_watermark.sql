-- Rows loaded after the stored table's high-water mark less 30 minutes; everything when there is no mark.
SELECT event_id, _file_name, _file_row, _loaded_at
FROM lending_events
WHERE (SELECT max(_loaded_at) FROM lending_events WHERE _loaded_at < TIMESTAMP '2026-06-29 00:00:00') IS NULL
   OR _loaded_at > (SELECT max(_loaded_at) FROM lending_events WHERE _loaded_at < TIMESTAMP '2026-06-29 00:00:00')
                   - INTERVAL 30 MINUTE
