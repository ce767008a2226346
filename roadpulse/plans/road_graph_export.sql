-- Sorted successor list of every node on the watched-road graph.
WITH kept AS (SELECT * FROM road_edges e
                WHERE EXISTS (SELECT 1 FROM watched_roads w WHERE list_contains(e.names, w.road_name)))
SELECT u AS src, list_sort(list(v)) AS neighbors FROM kept GROUP BY u
