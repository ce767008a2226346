-- Avenues numbered from 0 by descending reading count, ties by name.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     counts AS (SELECT avenue, count(*) AS readings FROM h WHERE avenue IS NOT NULL GROUP BY avenue)
SELECT avenue, readings,
       CAST(row_number() OVER (ORDER BY readings DESC, avenue) - 1 AS INTEGER) AS avenue_index
FROM counts
