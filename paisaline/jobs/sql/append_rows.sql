-- Stored loan-topic rows loaded before 2026-06-29, then the batch loaded since: every row kept.
SELECT event_id, _loaded_at AS loaded_at FROM lending_events
WHERE topic = 'lending.loan.events' AND _loaded_at < TIMESTAMP '2026-06-29 00:00:00'
UNION ALL
SELECT event_id, _loaded_at FROM lending_events
WHERE topic = 'lending.loan.events' AND _loaded_at >= TIMESTAMP '2026-06-29 00:00:00'
