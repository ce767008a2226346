-- Poll time of each reading as 'yyyy-MM-dd HH:mm:ss' in UTC, fraction dropped.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history)
SELECT reading_id, strftime(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time FROM h
