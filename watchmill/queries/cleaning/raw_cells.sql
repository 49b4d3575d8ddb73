-- One row per value of the six sources: null if missing, trimmed, and read as each type.
WITH cells AS (
    SELECT 'users' AS source, * FROM users_raw
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, landed_on))))
    UNION ALL
    SELECT 'content', * FROM content_raw
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, landed_on))))
    UNION ALL
    SELECT 'views', * FROM views_raw
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, landed_on))))
    UNION ALL
    SELECT 'ads', * FROM ads_raw
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, landed_on))))
    UNION ALL
    SELECT 'subscriptions', * FROM subscriptions_raw
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, landed_on))))
    UNION ALL
    SELECT 'support', * FROM support_raw
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (line_no, landed_on))))
),
trimmed AS (
    SELECT
        *,
        CASE WHEN raw NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA',
            '#N/A N/A', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN raw END AS given,
        regexp_replace(given, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS core
    FROM cells
)
SELECT
    source, line_no, landed_on, field, given, core,
    CASE WHEN core SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
          AND isfinite(try_cast(core AS DOUBLE))
         THEN try_cast(core AS DOUBLE) END AS as_number,
    CASE WHEN core SIMILAR TO '\d{4}-\d\d-\d\d' AND core >= '0001'
         THEN try_cast(core AS DATE) END AS as_date,
    CASE WHEN core SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND core >= '0001'
         THEN try_cast(core AS TIMESTAMP) END AS as_time
FROM trimmed
