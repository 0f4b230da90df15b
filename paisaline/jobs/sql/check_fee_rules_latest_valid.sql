-- One row when the newest fee-sheet pull is not the one served (also when none is served).
WITH pulls AS (
    SELECT upper(trim(nullif(product_code, ''))) AS product_code, nullif(fee_type, '') AS fee_type,
           nullif(fee_bps, '') AS bps_text, nullif(flat_fee_inr, '') AS flat_text,
           nullif(effective_from, '') AS from_text, nullif(effective_to, '') AS to_text,
           strptime(regexp_extract(_file_name, 'snapshot_ts=([0-9T-]+)', 1), '%Y-%m-%dT%H-%M-%S') AS snapshot_ts
    FROM fee_sheets
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(bps_text, '[0-9]+') THEN TRY_CAST(bps_text AS INTEGER) END AS fee_bps,
           CASE WHEN regexp_full_match(flat_text, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(flat_text AS DECIMAL(20, 2)) * 100 AS BIGINT) END AS flat_fee_paise,
           TRY_CAST(from_text AS DATE) AS effective_from, TRY_CAST(to_text AS DATE) AS effective_to,
           count(*) OVER (PARTITION BY snapshot_ts, upper(trim(nullif(product_code, '')))) AS n
    FROM pulls
), checked AS (
    SELECT *, coalesce(product_code IS NOT NULL AND product_code <> '' AND n = 1 AND fee_bps BETWEEN 0 AND 10000
                       AND (flat_text IS NULL OR flat_fee_paise IS NOT NULL) AND effective_from IS NOT NULL
                       AND (to_text IS NULL OR (effective_to IS NOT NULL AND effective_to >= effective_from)), false) AS ok
    FROM typed
), served AS (
    SELECT max(snapshot_ts) AS snapshot_ts FROM (SELECT snapshot_ts FROM checked GROUP BY snapshot_ts HAVING bool_and(ok))
)
, summary AS (
    SELECT (SELECT max(snapshot_ts) FROM pulls) AS latest_snapshot_ts, (SELECT snapshot_ts FROM served) AS served_snapshot_ts
)
SELECT latest_snapshot_ts, served_snapshot_ts FROM summary
WHERE served_snapshot_ts IS NULL OR served_snapshot_ts <> latest_snapshot_ts
