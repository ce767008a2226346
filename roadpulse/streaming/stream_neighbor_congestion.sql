-- Mean latest congestion over each message's two-hop reach, in arrival order.
WITH m AS (SELECT msg_partition, msg_offset, publish_ts,
                 coalesce(try(decode(value)),
                          try(decode(regexp_replace(value::VARCHAR, '\\x(F[5-9A-F]|C[01])',
                                                    '\\xEF\\xBF\\xBD', 'g')::BLOB))) AS txt
          FROM traffic_messages),
     j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS js
          FROM m),
     r AS (SELECT msg_partition, msg_offset, publish_ts,
                 CASE WHEN json_type(js, '$.avenue') = 'VARCHAR' THEN js->>'$.avenue' END AS avenue,
                 CASE WHEN json_type(js, '$.coords') = 'VARCHAR' THEN js->>'$.coords' END AS coords,
                 CASE WHEN json_type(js, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.timestamp' AS DOUBLE) END AS timestamp,
                 CASE WHEN json_type(js, '$.current_speed') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.current_speed' AS DOUBLE) END AS current_speed,
                 CASE WHEN json_type(js, '$.free_flow_speed') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.free_flow_speed' AS DOUBLE) END AS free_flow_speed,
                 CASE WHEN json_type(js, '$.confidence') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.confidence' AS DOUBLE) END AS confidence
          FROM j),
     rs AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM r),
     cr AS (SELECT * FROM rs WHERE avenue IS NOT NULL AND timestamp IS NOT NULL
                 AND current_speed IS NOT NULL AND congestion_index IS NOT NULL),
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
     o AS (SELECT *, row_number() OVER (ORDER BY publish_ts, msg_partition, msg_offset) AS ord FROM cr),
     probes AS (SELECT o.msg_partition, o.msg_offset, o.avenue, o.ord, r.member, r.hop
                FROM o JOIN reach r ON r.avenue = o.avenue),
     seen AS (SELECT p.*, ob.congestion_index AS seen FROM probes p
              ASOF LEFT JOIN o ob ON ob.avenue = p.member AND ob.ord < p.ord)
SELECT msg_partition, msg_offset, avenue,
       avg(CASE WHEN hop = 0 THEN coalesce(seen, 0) ELSE seen END) AS neighbor_congestion
FROM seen GROUP BY msg_partition, msg_offset, avenue
