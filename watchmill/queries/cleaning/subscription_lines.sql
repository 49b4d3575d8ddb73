-- Every subscription line with its values cleaned, kept or not.
SELECT
    *,
    CASE upper(cell['plan'].core)
        WHEN 'BASIC' THEN 'Basic' WHEN 'STANDARD' THEN 'Standard' WHEN 'PREMIUM' THEN 'Premium'
        WHEN 'FAMILY' THEN 'Family' WHEN 'PREM' THEN 'Premium' WHEN 'GOLD' THEN 'Premium'
        ELSE coalesce(cell['plan'].core, 'Unknown') END AS plan,
    CASE WHEN lower(cell['status'].core) IN ('active', 'cancelled', 'expired', 'paused')
         THEN lower(cell['status'].core) ELSE 'unknown' END AS status,
    cell['start_date'].as_date AS start_date
FROM judged_lines
WHERE source = 'subscriptions'
