-- Normalized records of each vendor's newest approved snapshot day, from that day's latest load.
WITH records AS (
    SELECT * FROM (WITH typed AS (
            SELECT md5(vendor || '|' || vendor_txn_id || '|' || upper(line_type)) AS partner_line_id,
                   'lending' AS business_unit, vendor, TRY_CAST(txn_date AS DATE) AS business_date,
                   upper(line_type) AS line_type, our_payment_ref AS payment_ref, vendor_txn_id AS vendor_ref,
                   our_customer_id AS customer_id, our_loan_id AS entity_id,
                   CASE WHEN regexp_full_match(amount_inr, '[+-]?[0-9]+(\.[0-9]{1,2})?')
                        THEN CAST(CAST(amount_inr AS DECIMAL(20, 2)) * 100 AS BIGINT) END AS amount_paise,
                   upper(txn_status) AS vendor_status, TRY_CAST(snapshot_date AS DATE) AS snapshot_date, _file_name
            FROM partner_lines
        )
        SELECT *, md5(concat_ws('|', coalesce(vendor_ref, ''), coalesce(line_type, ''), coalesce(payment_ref, ''),
                                coalesce(customer_id, ''), coalesce(entity_id, ''), coalesce(CAST(business_date AS VARCHAR), ''),
                                coalesce(CAST(amount_paise AS VARCHAR), ''), coalesce(vendor_status, ''))) AS row_hash
        FROM typed)
), approval AS (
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
    SELECT d.vendor, d.snapshot_date, d._file_name, d.row_count, d.previous_rows, t.trailer_rows,
           coalesce(t.trailer_rows IS NOT NULL AND t.trailer_rows = d.row_count
                    AND (d.previous_rows IS NULL OR (d.row_count * 10 >= d.previous_rows * 9
                                                     AND d.row_count * 10 <= d.previous_rows * 11)), false) AS is_approved
    FROM days d LEFT JOIN trailers t USING (vendor, snapshot_date)
), chosen AS (
    SELECT _file_name FROM approval WHERE is_approved
    QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY snapshot_date DESC) = 1
)
SELECT partner_line_id, business_unit, vendor, business_date, line_type, payment_ref, vendor_ref, customer_id, entity_id,
       amount_paise, vendor_status, snapshot_date, row_hash
FROM records WHERE _file_name IN (SELECT _file_name FROM chosen)
