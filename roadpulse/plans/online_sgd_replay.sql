-- Weights of the online linear model after each daily batch (one SGD step per day).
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
              ASOF LEFT JOIN o ob ON ob.avenue = p.member AND ob.ord < p.ord),
     nb AS (SELECT reading_id, avg(CASE WHEN hop = 0 THEN coalesce(seen, 0) ELSE seen END) AS neighbor_congestion
            FROM seen GROUP BY reading_id),
     lg AS (SELECT *, coalesce(lag(congestion_index, 1) OVER w, 0) AS lag1,
                   coalesce(lag(congestion_index, 2) OVER w, 0) AS lag2,
                   coalesce(lag(congestion_index, 3) OVER w, 0) AS lag3
            FROM cr WINDOW w AS (PARTITION BY avenue ORDER BY timestamp, reading_id)),
     ex AS (SELECT lg.reading_id, lg.avenue, lg.timestamp, lg.congestion_index AS label, lag1, lag2, lag3,
                   nb.neighbor_congestion,
                   sin(2 * pi() * (hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + minute(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) / 60.0) / 24) AS hour_sin,
                   cos(2 * pi() * (hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + minute(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) / 60.0) / 24) AS hour_cos
            FROM lg JOIN nb ON nb.reading_id = lg.reading_id),
     xs AS (SELECT reading_id, CAST(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000) AS DATE) AS batch_date, label / 100.0 AS y,
                   lag1 / 100.0 AS x1,
                   lag2 / 100.0 AS x2,
                   lag3 / 100.0 AS x3,
                   neighbor_congestion / 100.0 AS x4,
                   hour_sin AS x5,
                   hour_cos AS x6
            FROM ex),
     mo AS MATERIALIZED (SELECT batch_date, count(*) AS rows,
                   avg(x1*x1) AS g11,
                   avg(x1*x2) AS g12,
                   avg(x1*x3) AS g13,
                   avg(x1*x4) AS g14,
                   avg(x1*x5) AS g15,
                   avg(x1*x6) AS g16,
                   avg(x2*x1) AS g21,
                   avg(x2*x2) AS g22,
                   avg(x2*x3) AS g23,
                   avg(x2*x4) AS g24,
                   avg(x2*x5) AS g25,
                   avg(x2*x6) AS g26,
                   avg(x3*x1) AS g31,
                   avg(x3*x2) AS g32,
                   avg(x3*x3) AS g33,
                   avg(x3*x4) AS g34,
                   avg(x3*x5) AS g35,
                   avg(x3*x6) AS g36,
                   avg(x4*x1) AS g41,
                   avg(x4*x2) AS g42,
                   avg(x4*x3) AS g43,
                   avg(x4*x4) AS g44,
                   avg(x4*x5) AS g45,
                   avg(x4*x6) AS g46,
                   avg(x5*x1) AS g51,
                   avg(x5*x2) AS g52,
                   avg(x5*x3) AS g53,
                   avg(x5*x4) AS g54,
                   avg(x5*x5) AS g55,
                   avg(x5*x6) AS g56,
                   avg(x6*x1) AS g61,
                   avg(x6*x2) AS g62,
                   avg(x6*x3) AS g63,
                   avg(x6*x4) AS g64,
                   avg(x6*x5) AS g65,
                   avg(x6*x6) AS g66,
                   avg(x1*y) AS b1,
                   avg(x2*y) AS b2,
                   avg(x3*y) AS b3,
                   avg(x4*y) AS b4,
                   avg(x5*y) AS b5,
                   avg(x6*y) AS b6
            FROM xs GROUP BY batch_date),
     seqd AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY batch_date) AS n FROM mo)
SELECT * FROM (WITH RECURSIVE steps(n, batch_date, rows, b1, b2, b3, b4, b5, b6, w1, w2, w3, w4, w5, w6) AS (
         SELECT 0, NULL::DATE, 0::BIGINT, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE,
                0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
         UNION ALL
         SELECT m.n, m.batch_date, m.rows, s.w1, s.w2, s.w3, s.w4, s.w5, s.w6,
                   s.w1 - 0.01 * (m.g11 * s.w1 + m.g12 * s.w2 + m.g13 * s.w3 + m.g14 * s.w4 + m.g15 * s.w5 + m.g16 * s.w6 - m.b1),
                   s.w2 - 0.01 * (m.g21 * s.w1 + m.g22 * s.w2 + m.g23 * s.w3 + m.g24 * s.w4 + m.g25 * s.w5 + m.g26 * s.w6 - m.b2),
                   s.w3 - 0.01 * (m.g31 * s.w1 + m.g32 * s.w2 + m.g33 * s.w3 + m.g34 * s.w4 + m.g35 * s.w5 + m.g36 * s.w6 - m.b3),
                   s.w4 - 0.01 * (m.g41 * s.w1 + m.g42 * s.w2 + m.g43 * s.w3 + m.g44 * s.w4 + m.g45 * s.w5 + m.g46 * s.w6 - m.b4),
                   s.w5 - 0.01 * (m.g51 * s.w1 + m.g52 * s.w2 + m.g53 * s.w3 + m.g54 * s.w4 + m.g55 * s.w5 + m.g56 * s.w6 - m.b5),
                   s.w6 - 0.01 * (m.g61 * s.w1 + m.g62 * s.w2 + m.g63 * s.w3 + m.g64 * s.w4 + m.g65 * s.w5 + m.g66 * s.w6 - m.b6)
         FROM steps s JOIN seqd m ON m.n = s.n + 1)
               SELECT batch_date, rows, w1, w2, w3, w4, w5, w6 FROM steps WHERE n > 0)
