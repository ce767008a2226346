-- Directed links between avenues whose segments meet end to start.
WITH ea AS (SELECT u, v, replace(name, ' ', '_') AS avenue
           FROM (SELECT u, v, unnest(names) AS name FROM road_edges) WHERE name IS NOT NULL),
     links AS (SELECT DISTINCT a.avenue AS src, b.avenue AS dst FROM ea a JOIN ea b ON a.v = b.u
               WHERE a.avenue <> b.avenue)
SELECT src, dst FROM links
