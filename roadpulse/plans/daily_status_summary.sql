-- Readings per status and mean index per avenue and UTC date.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s)
SELECT avenue, CAST(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000) AS DATE) AS reading_date, count(*) AS readings,
       count(*) FILTER (WHERE status = 'Fluide') AS fluide,
       count(*) FILTER (WHERE status = 'Modere') AS modere,
       count(*) FILTER (WHERE status = 'Embouteillage') AS embouteillage,
       avg(CASE WHEN NOT isnan(congestion_index) THEN congestion_index END) AS avg_congestion
FROM sc WHERE avenue IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
