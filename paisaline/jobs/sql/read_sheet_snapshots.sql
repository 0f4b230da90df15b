-- Every fee-sheet pull as text, '' as NULL, with the pull time from its path.
SELECT nullif(product_code, '') AS product_code, nullif(fee_type, '') AS fee_type, nullif(fee_bps, '') AS fee_bps,
       nullif(flat_fee_inr, '') AS flat_fee_inr, nullif(effective_from, '') AS effective_from,
       nullif(effective_to, '') AS effective_to,
       strptime(regexp_extract(_file_name, 'snapshot_ts=([0-9T-]+)', 1), '%Y-%m-%dT%H-%M-%S') AS snapshot_ts
FROM fee_sheets
