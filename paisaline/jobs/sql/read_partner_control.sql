-- Control trailers typed: integer text becomes a number, anything else NULL.
SELECT vendor, TRY_CAST(snapshot_date AS DATE) AS snapshot_date,
       CASE WHEN regexp_full_match(trailer_rows, '[+-]?[0-9]+') THEN TRY_CAST(trailer_rows AS BIGINT) END AS trailer_rows,
       CASE WHEN regexp_full_match(trailer_paise, '[+-]?[0-9]+') THEN TRY_CAST(trailer_paise AS BIGINT) END AS trailer_paise,
       _file_name
FROM partner_controls
