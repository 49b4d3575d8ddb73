-- The views of files and stream together.
SELECT * FROM fact_view UNION ALL BY NAME SELECT * FROM stream_view_facts
