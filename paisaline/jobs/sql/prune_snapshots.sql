-- Partner raw rows of snapshot days 2026-06-29 and later.
SELECT vendor_txn_id, snapshot_date, _file_name, _file_row FROM partner_lines
WHERE TRY_CAST(snapshot_date AS DATE) >= DATE '2026-06-29'
