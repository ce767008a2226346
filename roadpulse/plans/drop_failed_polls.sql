-- Distinct successful responses (status 200 with a JSON body).
WITH pr AS (SELECT DISTINCT ON (response_id) * FROM poll_responses)
SELECT response_id, point_id, fetched_at, body FROM pr WHERE (http_status = 200 AND body IS NOT NULL AND json_valid(body))
