-- Current legacy collection cases: the change at the greatest log position per key, deletes dropped.
WITH latest AS (
    SELECT * FROM legacy_changes QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY lsn DESC) = 1
)
SELECT json_extract_string("after", '$.case_id') AS case_id, json_extract_string("after", '$.loan_id') AS loan_id,
       json_extract_string("after", '$.agency_code') AS agency_code, json_extract_string("after", '$.stage') AS stage,
       TRY_CAST(json_extract_string("after", '$.promise_to_pay_date') AS DATE) AS promise_to_pay_date,
       json_extract_string("after", '$.notes') AS notes, lsn, commit_ts
FROM latest
WHERE op <> 'd'
