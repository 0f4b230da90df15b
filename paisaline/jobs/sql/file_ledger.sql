-- Status of every landed file against the file names the raw tables hold.
WITH loaded AS (
    SELECT DISTINCT _file_name AS path FROM (
        SELECT _file_name FROM lending_events UNION ALL SELECT _file_name FROM unit_events
        UNION ALL SELECT _file_name FROM partner_lines UNION ALL SELECT _file_name FROM partner_controls
        UNION ALL SELECT _file_name FROM settlement_pages)
), f AS (
    SELECT l.*, ld.path IS NOT NULL AS is_loaded FROM landed_files l LEFT JOIN loaded ld USING (path)
)
SELECT path, checksum, last_modified,
       CASE WHEN is_loaded THEN 'LOADED'
            WHEN EXISTS (SELECT 1 FROM f g WHERE g.checksum = f.checksum AND g.path <> f.path
                         AND (g.is_loaded OR g.last_modified < f.last_modified
                              OR (g.last_modified = f.last_modified AND g.path < f.path))) THEN 'SKIPPED_DUPLICATE'
            WHEN last_modified <= TIMESTAMPTZ '2026-06-30 20:00:00+00' THEN 'LATE'
            ELSE 'PENDING' END AS status
FROM f
