-- Polls, successes, quota refusals and failures per point and UTC fetch date.
WITH pr AS (SELECT DISTINCT ON (response_id) * FROM poll_responses)
SELECT point_id, CAST(make_timestamp(CAST(floor(fetched_at) AS BIGINT) * 1000000) AS DATE) AS poll_date,
       count(*) AS polls, count(*) FILTER (WHERE coalesce((http_status = 200 AND body IS NOT NULL AND json_valid(body)), false)) AS ok_polls,
       count(*) FILTER (WHERE http_status = 429) AS quota_errors,
       count(*) - count(*) FILTER (WHERE coalesce((http_status = 200 AND body IS NOT NULL AND json_valid(body)), false)) AS failed
FROM pr GROUP BY 1, 2
