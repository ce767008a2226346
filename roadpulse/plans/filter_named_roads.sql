-- Road segments carrying a watched road name (exact match).
WITH kept AS (SELECT * FROM road_edges e
                WHERE EXISTS (SELECT 1 FROM watched_roads w WHERE list_contains(e.names, w.road_name)))
SELECT u, v, key, names FROM kept
