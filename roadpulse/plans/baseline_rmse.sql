-- Per avenue, error of forecasting each speed by the previous one.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     k AS (SELECT * FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     l AS (SELECT *,
                 lag(current_speed, 1) OVER w AS speed_lag_1,
                 lag(current_speed, 2) OVER w AS speed_lag_2
          FROM k WINDOW w AS (PARTITION BY avenue ORDER BY timestamp, reading_id)),
     t AS (SELECT *, speed_lag_1 - speed_lag_2 AS trend, hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS hour,
                 dayofweek(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + 1 AS day_of_week FROM l),
     tr AS (SELECT * FROM t
           WHERE reading_id IS NOT NULL AND avenue IS NOT NULL AND coords IS NOT NULL
             AND timestamp IS NOT NULL AND NOT isnan(timestamp)
             AND current_speed IS NOT NULL AND NOT isnan(current_speed)
             AND free_flow_speed IS NOT NULL AND NOT isnan(free_flow_speed)
             AND confidence IS NOT NULL AND NOT isnan(confidence) AND archived_at IS NOT NULL
             AND speed_lag_1 IS NOT NULL AND NOT isnan(speed_lag_1)
             AND speed_lag_2 IS NOT NULL AND NOT isnan(speed_lag_2)
             AND trend IS NOT NULL AND NOT isnan(trend)
             AND hour IS NOT NULL AND day_of_week IS NOT NULL)
SELECT avenue, count(*) AS rows, sqrt(avg((current_speed - speed_lag_1) ^ 2)) AS rmse
FROM tr GROUP BY avenue
