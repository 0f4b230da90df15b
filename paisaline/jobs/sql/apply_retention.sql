-- Raw event rows within the 90-day retention of run date 2026-06-30, by India load date.
SELECT event_id, _file_name, _file_row, _loaded_at
FROM lending_events
WHERE CAST(_loaded_at + INTERVAL 330 MINUTE AS DATE) >= DATE '2026-04-02'
