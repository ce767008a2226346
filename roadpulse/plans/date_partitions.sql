-- UTC year, month and day of each reading's poll time.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history)
SELECT reading_id, CAST(year(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS day FROM h
