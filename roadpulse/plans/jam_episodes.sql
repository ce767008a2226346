-- Unbroken runs of readings with a congestion index of 50 or more, per avenue.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     c AS (SELECT reading_id, avenue, timestamp, current_speed, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index
          FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     cr AS (SELECT * FROM c WHERE current_speed IS NOT NULL AND NOT isnan(current_speed)
            AND congestion_index IS NOT NULL AND NOT isnan(congestion_index)),
     n AS (SELECT *, row_number() OVER w AS pos, lead(timestamp) OVER w AS next_time
           FROM cr WINDOW w AS (PARTITION BY avenue ORDER BY timestamp, reading_id)),
     g AS (SELECT *, pos - row_number() OVER (PARTITION BY avenue ORDER BY pos) AS run
           FROM n WHERE congestion_index >= 50)
SELECT arg_min(reading_id, pos) AS first_reading_id, avenue,
       make_timestamp(CAST(round(min(timestamp) * 1000000) AS BIGINT)) AS started_at,
       make_timestamp(CAST(round(last(next_time ORDER BY pos) * 1000000) AS BIGINT)) AS cleared_at,
       count(*) AS readings, max(congestion_index) AS peak_congestion
FROM g GROUP BY avenue, run
