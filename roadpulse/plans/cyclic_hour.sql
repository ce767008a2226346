-- Time of day of each reading on the unit circle (seconds ignored).
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     hh AS (SELECT reading_id, hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + minute(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) / 60.0 AS hd FROM h)
SELECT reading_id, sin(2 * pi() * hd / 24) AS hour_sin, cos(2 * pi() * hd / 24) AS hour_cos FROM hh
