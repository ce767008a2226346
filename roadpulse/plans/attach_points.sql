-- Distinct responses of known points with the point's avenue and coords.
WITH pr AS (SELECT DISTINCT ON (response_id) * FROM poll_responses)
SELECT pr.response_id, pr.point_id, p.avenue, p.coords FROM pr JOIN road_points p ON p.point_id = pr.point_id
