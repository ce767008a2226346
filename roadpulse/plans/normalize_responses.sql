-- Speed fields of every distinct response; failed or empty bodies give nulls.
WITH pr AS (SELECT DISTINCT ON (response_id) * FROM poll_responses)
SELECT response_id, point_id, http_status, fetched_at AS timestamp,
       CASE WHEN json_valid(body) AND json_type(body, '$.flowSegmentData.currentSpeed') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.flowSegmentData.currentSpeed') AS DOUBLE) END AS current_speed,
       CASE WHEN json_valid(body) AND json_type(body, '$.flowSegmentData.freeFlowSpeed') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.flowSegmentData.freeFlowSpeed') AS DOUBLE) END AS free_flow_speed,
       CASE WHEN json_valid(body) AND json_type(body, '$.flowSegmentData.confidence') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.flowSegmentData.confidence') AS DOUBLE) END AS confidence
FROM pr
