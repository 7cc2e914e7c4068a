-- Points with a known day code and its description.
SELECT p.*, d.description AS day_description
FROM gps_points p JOIN day_type d ON p.day_id = d.id
