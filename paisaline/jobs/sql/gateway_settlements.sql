-- One record per gateway settlement: the copy with the latest update, then later load, then greater file name.
WITH copies AS (
    SELECT unnest(json_extract(raw, '$.data[*]')) AS c, _file_name, _loaded_at FROM settlement_pages
), newest AS (
    SELECT * FROM copies WHERE json_extract_string(c, '$.settlement_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(c, '$.settlement_id')
                               ORDER BY TRY_CAST(json_extract_string(c, '$.updated_at') AS TIMESTAMPTZ) DESC NULLS LAST,
                                        _loaded_at DESC, _file_name DESC) = 1
), typed AS (
    SELECT json_extract_string(c, '$.settlement_id') AS partner_line_id, 'recharge' AS business_unit, json_extract_string(c, '$.gateway') AS vendor,
           CAST(TRY_CAST(json_extract_string(c, '$.settled_at') AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Kolkata' AS DATE) AS business_date, 'TRANSACTION' AS line_type,
           json_extract_string(c, '$.payment_ref') AS payment_ref, json_extract_string(c, '$.utr') AS vendor_ref, CAST(NULL AS VARCHAR) AS customer_id,
           json_extract_string(c, '$.order_id') AS entity_id,
           CASE WHEN regexp_full_match(json_extract_string(c, '$.amount'), '[+-]?[0-9]+(\.[0-9]{1,2})?')
                THEN CAST(CAST(json_extract_string(c, '$.amount') AS DECIMAL(20, 2)) * 100 AS BIGINT) END AS amount_paise,
           json_extract_string(c, '$.status') AS vendor_status, CAST(_loaded_at + INTERVAL 330 MINUTE AS DATE) AS snapshot_date
    FROM newest
)
SELECT *, md5(concat_ws('|', coalesce(vendor_ref, ''), coalesce(line_type, ''), coalesce(payment_ref, ''),
                        coalesce(customer_id, ''), coalesce(entity_id, ''), coalesce(CAST(business_date AS VARCHAR), ''),
                        coalesce(CAST(amount_paise AS VARCHAR), ''), coalesce(vendor_status, ''))) AS row_hash
FROM typed
