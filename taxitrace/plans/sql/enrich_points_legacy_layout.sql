-- Enriched points with the old job's column misplacement.
SELECT p.trip_id, c.description AS call_id, d.description AS taxi_id,
       TRY_CAST(p.taxi_id AS BIGINT) AS timestamp_trip_id, CAST(p.timestamp_trip_id AS VARCHAR) AS day_id,
       p.missing_data, p.lon, p.lat, p.seq
FROM gps_points p JOIN call_type c ON p.call_id = c.id JOIN day_type d ON p.day_id = d.id
WHERE regexp_full_match(p.taxi_id, '[+-]?[0-9]+') AND TRY_CAST(p.taxi_id AS BIGINT) IS NOT NULL
  AND p.timestamp_trip_id IS NOT NULL
