-- One row per raw line, with its cells by name and each fault that makes cleaning drop it.
WITH lines AS (
    SELECT
        source, line_no, landed_on,
        map(list(field), list(struct_pack(given, core, as_number, as_date, as_time))) AS cell
    FROM raw_cells
    GROUP BY ALL
),
keyed AS (
    SELECT
        *,
        cell[CASE source WHEN 'users' THEN 'user_id' WHEN 'content' THEN 'content_id'
                         WHEN 'views' THEN 'event_id' WHEN 'ads' THEN 'ad_event_id'
                         WHEN 'support' THEN 'ticket_id' ELSE 'subscription_id' END].given
            AS business_key
    FROM lines
),
flagged AS (
    SELECT
        *,
        min(line_no) OVER (PARTITION BY source, business_key) AS first_line_no,
        source NOT IN ('users', 'content') AND (cell['user_id'].given IN (
            SELECT business_key FROM keyed WHERE source = 'users')) IS NOT TRUE AS unknown_user,
        source IN ('views', 'ads') AND (cell['content_id'].given IN (
            SELECT business_key FROM keyed WHERE source = 'content')) IS NOT TRUE
            AS unknown_content,
        source IN ('views', 'ads', 'support')
            AND coalesce(cell['event_timestamp'].as_time, cell['created_at'].as_time) IS NULL
            AS bad_time
    FROM keyed
)
SELECT
    *,
    business_key IS NOT NULL AND line_no = first_line_no AS leads_key,
    leads_key AND NOT unknown_user AND NOT unknown_content AS has_parents,
    has_parents AND NOT bad_time AS is_kept
FROM flagged
