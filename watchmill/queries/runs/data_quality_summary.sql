SELECT
    overall_status,
    count(*) FILTER (status = 'pass') AS passing,
    count(*) FILTER (status = 'warn') AS warning,
    count(*) FILTER (status = 'fail') AS failing
FROM data_quality_report
GROUP BY ALL
