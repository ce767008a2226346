-- Mean congestion of the avenue over the half hour up to each reading.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     c AS (SELECT reading_id, avenue, timestamp, current_speed, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index
          FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     cr AS (SELECT * FROM c WHERE current_speed IS NOT NULL AND NOT isnan(current_speed)
            AND congestion_index IS NOT NULL AND NOT isnan(congestion_index))
SELECT reading_id, avenue, count(*) OVER w AS window_readings, avg(congestion_index) OVER w AS avg_congestion
FROM cr WINDOW w AS (PARTITION BY avenue ORDER BY timestamp RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW)
