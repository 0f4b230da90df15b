-- Per partner file: rows, rejected lines, loaded paise, the day's latest trailer, and the hold status.
WITH lines AS (
    SELECT _file_name, vendor, TRY_CAST(snapshot_date AS DATE) AS snapshot_date,
           CASE WHEN regexp_full_match(amount_inr, '[+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN CAST(CAST(amount_inr AS DECIMAL(20, 2)) * 100 AS BIGINT) END AS paise,
           TRY_CAST(txn_date AS DATE) AS business_date
    FROM partner_lines
), files AS (
    SELECT _file_name, vendor, snapshot_date, count(*) AS "rows",
           count(*) FILTER (WHERE paise IS NULL OR business_date IS NULL) AS rejected,
           CAST(coalesce(sum(paise), 0) AS BIGINT) AS loaded_paise
    FROM lines GROUP BY ALL
), trailers AS (
    SELECT vendor, TRY_CAST(snapshot_date AS DATE) AS snapshot_date,
           CASE WHEN regexp_full_match(trailer_rows, '[+-]?[0-9]+') THEN TRY_CAST(trailer_rows AS BIGINT) END AS trailer_rows,
           CASE WHEN regexp_full_match(trailer_paise, '[+-]?[0-9]+') THEN TRY_CAST(trailer_paise AS BIGINT) END AS trailer_paise
    FROM partner_controls
    QUALIFY row_number() OVER (PARTITION BY vendor, TRY_CAST(snapshot_date AS DATE)
                               ORDER BY _loaded_at DESC, _file_name DESC) = 1
)
SELECT f._file_name, f.vendor, f.snapshot_date, f."rows", f.rejected, f.loaded_paise, t.trailer_rows, t.trailer_paise,
       CASE WHEN t.trailer_rows IS NULL OR f."rows" IS DISTINCT FROM t.trailer_rows
                 OR f.loaded_paise IS DISTINCT FROM t.trailer_paise THEN 'HELD'
            WHEN f.rejected * 100 > f."rows" THEN 'QUARANTINED' ELSE 'OK' END AS status
FROM files f LEFT JOIN trailers t USING (vendor, snapshot_date)
