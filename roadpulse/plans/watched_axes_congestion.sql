-- Congestion summary of each watched road, matched to readings by avenue spelling.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s),
     wr AS (SELECT road_name, priority, replace(road_name, ' ', '_') AS avenue FROM watched_roads)
SELECT wr.road_name, wr.priority, wr.avenue, count(sc.reading_id) AS readings,
       avg(CASE WHEN NOT isnan(sc.congestion_index) THEN sc.congestion_index END) AS avg_congestion,
       count(sc.reading_id) FILTER (WHERE sc.status = 'Embouteillage') AS jam_readings
FROM wr LEFT JOIN sc ON sc.avenue = wr.avenue
GROUP BY wr.road_name, wr.priority, wr.avenue
