-- Loan winners of loads since 2026-06-29 that beat the winner of earlier loads (new loan or higher sequence).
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
)
SELECT b.loan_id, b.sequence, b.event_id, b.loaded_at
FROM bat b LEFT JOIN cur c ON b.loan_id = c.loan_id
WHERE c.loan_id IS NULL OR b.sequence > c.sequence
