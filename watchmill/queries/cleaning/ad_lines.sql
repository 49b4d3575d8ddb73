-- The ad lines with their flags as read, before a click forces an impression.
SELECT
    *,
    CASE WHEN lower(cell['impression'].core) IN ('1', 'yes') THEN 1
         WHEN lower(cell['impression'].core) IN ('0', 'no') THEN 0 END AS shown,
    CASE WHEN lower(cell['click'].core) IN ('1', 'yes', 'clicked') THEN 1
         WHEN lower(cell['click'].core) IN ('0', 'no') THEN 0 END AS clicked
FROM judged_lines
WHERE source = 'ads'
