-- Previous two speeds and their trend per avenue series.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     k AS (SELECT * FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     l AS (SELECT *,
                 lag(current_speed, 1) OVER w AS speed_lag_1,
                 lag(current_speed, 2) OVER w AS speed_lag_2
          FROM k WINDOW w AS (PARTITION BY avenue ORDER BY timestamp, reading_id))
SELECT reading_id, avenue, current_speed, speed_lag_1, speed_lag_2, speed_lag_1 - speed_lag_2 AS trend FROM l
