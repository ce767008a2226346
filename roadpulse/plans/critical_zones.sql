-- Readings, mean index and jam share per 0.01-degree grid cell.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s),
     cells AS (SELECT *,
                 CASE WHEN TRY_CAST(trim(split_part(coords, ',', 1)) AS DOUBLE) IS NOT NULL
                      THEN floor(CAST(trim(split_part(coords, ',', 1)) AS DECIMAL(20, 10)) / 0.01) END AS clat,
                 CASE WHEN TRY_CAST(CASE WHEN strpos(coords, ',') > 0 THEN trim(substr(coords, strpos(coords, ',') + 1)) END AS DOUBLE) IS NOT NULL
                      THEN floor(CAST(CASE WHEN strpos(coords, ',') > 0 THEN trim(substr(coords, strpos(coords, ',') + 1)) END AS DECIMAL(20, 10)) / 0.01) END AS clon
               FROM sc)
SELECT CAST(clat * 0.01 AS DOUBLE) AS cell_lat, CAST(clon * 0.01 AS DOUBLE) AS cell_lon, count(*) AS readings,
       avg(CASE WHEN NOT isnan(congestion_index) THEN congestion_index END) AS avg_congestion,
       count(*) FILTER (WHERE status = 'Embouteillage') / count(*) AS jam_share
FROM cells WHERE clat IS NOT NULL AND clon IS NOT NULL
GROUP BY clat, clon
