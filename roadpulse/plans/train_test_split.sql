-- Deterministic 80/20 split on the MD5 of the reading id.
SELECT DISTINCT reading_id,
       CAST('0x' || substr(md5(CAST(reading_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 < 80 AS is_train
FROM speed_history
