-- Per link between read avenues: quarter hours in which a jam on src is followed by one on dst.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     c AS (SELECT reading_id, avenue, timestamp, current_speed, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index
          FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     cr AS (SELECT * FROM c WHERE current_speed IS NOT NULL AND NOT isnan(current_speed)
            AND congestion_index IS NOT NULL AND NOT isnan(congestion_index)),
     slots AS (SELECT avenue, CAST(floor(timestamp / 900) AS BIGINT) AS slot, bool_or(congestion_index >= 50) AS jammed
               FROM cr GROUP BY 1, 2),
     named AS (SELECT u, v, replace(name, ' ', '_') AS avenue FROM (SELECT u, v, unnest(names) AS name FROM road_edges)
               WHERE name IS NOT NULL),
     links AS (SELECT DISTINCT a.avenue AS src, b.avenue AS dst FROM named a JOIN named b ON a.v = b.u
               WHERE a.avenue <> b.avenue AND a.avenue IN (SELECT avenue FROM slots)
                     AND b.avenue IN (SELECT avenue FROM slots)),
     pairs AS (SELECT l.src, l.dst, s.jammed AS src_jam, d.jammed AS dst_jam
               FROM links l JOIN slots s ON s.avenue = l.src JOIN slots d ON d.avenue = l.dst AND d.slot = s.slot + 1)
SELECT l.src, l.dst, count(p.src) AS slots, count(*) FILTER (WHERE src_jam) AS src_jams,
       count(*) FILTER (WHERE dst_jam) AS dst_jams, count(*) FILTER (WHERE src_jam AND dst_jam) AS followed
FROM links l LEFT JOIN pairs p ON p.src = l.src AND p.dst = l.dst GROUP BY 1, 2
