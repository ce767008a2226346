-- Avenues within two steps of each read avenue, with the fewest steps.
WITH ea AS (SELECT u, v, replace(name, ' ', '_') AS avenue
           FROM (SELECT u, v, unnest(names) AS name FROM road_edges) WHERE name IS NOT NULL),
     links AS (SELECT DISTINCT a.avenue AS src, b.avenue AS dst FROM ea a JOIN ea b ON a.v = b.u
               WHERE a.avenue <> b.avenue),
     keys AS (SELECT DISTINCT avenue FROM speed_history WHERE avenue IS NOT NULL),
     hop1 AS (SELECT DISTINCT k.avenue, l.dst AS member FROM keys k JOIN links l ON l.src = k.avenue),
     hop2 AS (SELECT DISTINCT h1.avenue, l.dst AS member FROM hop1 h1 JOIN links l ON l.src = h1.member),
     reach AS (SELECT avenue, avenue AS member, 0 AS hop FROM keys
               UNION ALL SELECT avenue, member, 1 FROM hop1 WHERE member <> avenue
               UNION ALL SELECT avenue, member, 2 FROM hop2
                 WHERE member <> avenue
                   AND NOT EXISTS (SELECT 1 FROM hop1 x WHERE x.avenue = hop2.avenue AND x.member = hop2.member))
SELECT avenue, member, CAST(hop AS INTEGER) AS hop FROM reach
