-- Node ids that start or end any road segment.
SELECT u AS id FROM road_edges UNION SELECT v FROM road_edges
