-- The ads of files and stream together.
SELECT * FROM fact_ad UNION ALL BY NAME SELECT * FROM stream_ad_facts
