-- Stored winners of loads before 2026-06-29 merged with the guarded winners of later loads.
WITH ranked AS (
    SELECT aggregate_id AS loan_id, sequence, event_id, _loaded_at AS loaded_at,
           _loaded_at >= TIMESTAMP '2026-06-29 00:00:00' AS in_batch
    FROM lending_events WHERE topic = 'lending.loan.events'
), cur AS (
    SELECT * FROM ranked WHERE NOT in_batch
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY sequence DESC NULLS LAST, loaded_at DESC, event_id) = 1
), bat AS (
    SELECT * FROM ranked WHERE in_batch
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY sequence DESC NULLS LAST, loaded_at DESC, event_id) = 1
), guarded AS (
    SELECT b.* FROM bat b LEFT JOIN cur c ON b.loan_id = c.loan_id
    WHERE c.loan_id IS NULL OR b.sequence > c.sequence
)
SELECT loan_id, sequence, event_id FROM guarded
UNION ALL
SELECT loan_id, sequence, event_id FROM cur WHERE loan_id NOT IN (SELECT loan_id FROM guarded)
