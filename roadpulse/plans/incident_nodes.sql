-- Road nodes touching a watched road segment.
WITH kept AS (SELECT * FROM road_edges e
                WHERE EXISTS (SELECT 1 FROM watched_roads w WHERE list_contains(e.names, w.road_name))),
     ends AS (SELECT u AS id FROM kept UNION SELECT v FROM kept)
SELECT osmid AS id, y, x FROM road_nodes WHERE osmid IN (SELECT id FROM ends)
