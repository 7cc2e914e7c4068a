-- Points with both codes replaced by their descriptions.
SELECT p.trip_id, c.description AS call_id, p.taxi_id, p.timestamp_trip_id, d.description AS day_id,
       p.missing_data, p.lon, p.lat, p.seq
FROM gps_points p JOIN call_type c ON p.call_id = c.id JOIN day_type d ON p.day_id = d.id
