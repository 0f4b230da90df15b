-- Landed gateway pages of settlement dates up to 2026-06-30, unparsed.
SELECT raw, _file_name, _loaded_at FROM settlement_pages
WHERE TRY_CAST(regexp_extract(_file_name, 'settlement_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) <= DATE '2026-06-30'
