-- Each message's fields, and its first fault apart from unknown references.
WITH documents AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS document
    FROM stream_messages
),
fields AS (
    SELECT *, map_from_entries([
        (name, CASE WHEN (document -> name)::VARCHAR != 'NaN' THEN document ->> name END)
        FOR name IN json_keys(document)
    ]) AS sent
    FROM documents
),
typed AS (
    SELECT
        *,
        if(topic = 'views', 'views', 'ads') AS source,
        sent[if(topic = 'views', 'event_id', 'ad_event_id')] AS event_key,
        regexp_extract(
            sent['timestamp'],
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS stamp,
        coalesce(try_cast(stamp['sign'] || stamp['hours'] AS INT) * 60
                 + try_cast(stamp['sign'] || stamp['minutes'] AS INT), 0) AS offset_minutes,
        try_cast(stamp['clock'] AS TIMESTAMP) - to_minutes(offset_minutes) AS event_timestamp,
        try_cast(sent['watch_seconds'] AS DECIMAL(10, 2)) AS watch_seconds,
        CASE try_cast(sent['impression'] AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS impression,
        CASE try_cast(sent['click'] AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END AS click
    FROM fields
)
SELECT
    msg_no, topic, payload, received_at, source, event_key,
    sent['user_id'] AS user_id,
    sent['content_id'] AS content_id,
    sent['campaign_id'] AS campaign_id,
    sent['event_type'] AS event_type,
    event_timestamp, watch_seconds, impression, click,
    CASE WHEN document IS NULL THEN 'malformed'
         WHEN event_timestamp IS NULL THEN 'bad_timestamp'
         WHEN event_key IS NULL OR (source = 'views' AND event_type IS NULL) THEN 'missing_field'
         WHEN source = 'views' AND sent['watch_seconds'] IS NOT NULL AND watch_seconds IS NULL
           OR source = 'ads' AND sent['impression'] IS NOT NULL AND impression IS NULL
           OR source = 'ads' AND sent['click'] IS NOT NULL AND click IS NULL
         THEN 'bad_number' END AS fault
FROM typed
