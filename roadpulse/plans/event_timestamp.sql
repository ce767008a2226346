-- Poll time of each reading as a timestamp rounded to the microsecond.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history)
SELECT reading_id, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS event_ts FROM h
