-- Congestion by every choice of avenue, UTC weekday and hour.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s),
     g AS (SELECT *, CAST(dayofweek(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + 1 AS INTEGER) AS day_of_week,
                  CAST(hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS hour FROM sc)
SELECT grouping(avenue) = 0 AS by_avenue, grouping(day_of_week) = 0 AS by_day_of_week, grouping(hour) = 0 AS by_hour,
       avenue, day_of_week, hour, count(*) AS readings,
       avg(CASE WHEN NOT isnan(congestion_index) THEN congestion_index END) AS avg_congestion,
       count(*) FILTER (WHERE status = 'Embouteillage') / count(*) AS jam_share
FROM g GROUP BY CUBE (avenue, day_of_week, hour)
