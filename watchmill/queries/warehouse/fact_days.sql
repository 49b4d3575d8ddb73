-- The days on which the files hold a fact.
SELECT event_timestamp::DATE AS full_date FROM clean_views
UNION SELECT event_timestamp::DATE FROM clean_ads
UNION SELECT start_date FROM clean_subscriptions WHERE start_date IS NOT NULL
UNION SELECT created_at::DATE FROM clean_support
