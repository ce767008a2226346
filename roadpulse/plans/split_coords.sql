-- Latitude and longitude of every monitored point, null where the text is bad.
SELECT point_id, TRY_CAST(trim(split_part(coords, ',', 1)) AS DOUBLE) AS lat, TRY_CAST(CASE WHEN strpos(coords, ',') > 0 THEN trim(substr(coords, strpos(coords, ',') + 1)) END AS DOUBLE) AS lon FROM road_points
