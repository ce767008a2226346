-- Sorted successor list of every node with an outgoing segment.
SELECT u AS src, list_sort(list(v)) AS neighbors FROM road_edges GROUP BY u
