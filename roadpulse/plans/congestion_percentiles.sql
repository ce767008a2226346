-- Median and 85th percentile of the index per avenue and UTC hour.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s)
SELECT avenue, CAST(hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS hour, count(*) AS readings,
       quantile_disc(CASE WHEN NOT isnan(congestion_index) THEN congestion_index END, 0.5) AS p50, quantile_disc(CASE WHEN NOT isnan(congestion_index) THEN congestion_index END, 0.85) AS p85
FROM sc WHERE avenue IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
