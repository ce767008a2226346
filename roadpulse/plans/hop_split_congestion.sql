-- Neighbour congestion split into one-hop and two-hop rings.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     c AS (SELECT reading_id, avenue, timestamp, current_speed, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index
          FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     cr AS (SELECT * FROM c WHERE current_speed IS NOT NULL AND NOT isnan(current_speed)
            AND congestion_index IS NOT NULL AND NOT isnan(congestion_index)),
     ea AS (SELECT u, v, replace(name, ' ', '_') AS avenue
           FROM (SELECT u, v, unnest(names) AS name FROM road_edges) WHERE name IS NOT NULL),
     links AS (SELECT DISTINCT a.avenue AS src, b.avenue AS dst FROM ea a JOIN ea b ON a.v = b.u
               WHERE a.avenue <> b.avenue),
     keys AS (SELECT DISTINCT avenue FROM cr),
     hop1 AS (SELECT DISTINCT k.avenue, l.dst AS member FROM keys k JOIN links l ON l.src = k.avenue),
     hop2 AS (SELECT DISTINCT h1.avenue, l.dst AS member FROM hop1 h1 JOIN links l ON l.src = h1.member),
     reach AS (SELECT avenue, avenue AS member, 0 AS hop FROM keys
               UNION ALL SELECT avenue, member, 1 FROM hop1 WHERE member <> avenue
               UNION ALL SELECT avenue, member, 2 FROM hop2
                 WHERE member <> avenue
                   AND NOT EXISTS (SELECT 1 FROM hop1 x WHERE x.avenue = hop2.avenue AND x.member = hop2.member)),
     o AS (SELECT *, row_number() OVER (ORDER BY timestamp, reading_id) AS ord FROM cr),
     probes AS (SELECT o.reading_id, o.avenue, o.ord, r.member, r.hop FROM o JOIN reach r ON r.avenue = o.avenue),
     seen AS (SELECT p.*, ob.congestion_index AS seen FROM probes p
              ASOF LEFT JOIN o ob ON ob.avenue = p.member AND ob.ord < p.ord)
SELECT reading_id, avg(seen) FILTER (WHERE hop = 1) AS hop1_congestion,
       avg(seen) FILTER (WHERE hop = 2) AS hop2_congestion
FROM seen GROUP BY reading_id
