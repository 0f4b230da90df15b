-- Truncation guard per vendor day over each day's latest load.
WITH files AS (
    SELECT vendor, TRY_CAST(snapshot_date AS DATE) AS snapshot_date, _file_name, count(*) AS row_count,
           max(_loaded_at) AS loaded
    FROM partner_lines GROUP BY ALL
), latest AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY vendor, snapshot_date ORDER BY loaded DESC, _file_name DESC) = 1
), days AS (
    SELECT *, lag(row_count) OVER (PARTITION BY vendor ORDER BY snapshot_date) AS previous_rows FROM latest
), trailers AS (
    SELECT vendor, TRY_CAST(snapshot_date AS DATE) AS snapshot_date,
           CASE WHEN regexp_full_match(trailer_rows, '[+-]?[0-9]+') THEN TRY_CAST(trailer_rows AS BIGINT) END AS trailer_rows
    FROM partner_controls
    QUALIFY row_number() OVER (PARTITION BY vendor, TRY_CAST(snapshot_date AS DATE)
                               ORDER BY _loaded_at DESC, _file_name DESC) = 1
)
SELECT d.vendor, d.snapshot_date, d.row_count, d.previous_rows, t.trailer_rows,
       coalesce(t.trailer_rows IS NOT NULL AND t.trailer_rows = d.row_count
                AND (d.previous_rows IS NULL OR (d.row_count * 10 >= d.previous_rows * 9
                                                 AND d.row_count * 10 <= d.previous_rows * 11)), false) AS is_approved
FROM days d LEFT JOIN trailers t USING (vendor, snapshot_date)
