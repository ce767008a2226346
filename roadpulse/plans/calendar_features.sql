-- UTC hour, weekday (1 = Sunday) and weekend flag of each reading's poll time.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     cal AS (SELECT reading_id, CAST(hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS hour,
                    CAST(dayofweek(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + 1 AS INTEGER) AS day_of_week FROM h)
SELECT reading_id, hour, day_of_week,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend FROM cal
