SELECT
    source AS table_name,
    count(*) AS raw_rows,
    count(*) FILTER (line_no > first_line_no) AS duplicate_rows,
    count(*) FILTER (line_no = first_line_no AND business_key IS NULL) AS missing_key_rows,
    count(*) FILTER (leads_key AND unknown_user) AS unknown_user_rows,
    count(*) FILTER (leads_key AND unknown_content) AS unknown_content_rows,
    count(*) FILTER (has_parents AND bad_time) AS bad_time_rows,
    count(*) FILTER (is_kept) AS clean_rows
FROM judged_lines
GROUP BY ALL
