-- Points with a known call code and its description.
SELECT p.*, c.description AS call_description
FROM gps_points p JOIN call_type c ON p.call_id = c.id
