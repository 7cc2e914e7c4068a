-- Trips and mean km per known call type.
WITH cp AS (SELECT * FROM gps_points WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
kept AS (SELECT * FROM cp),
lg AS (
    SELECT trip_id, lon, lat, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM kept
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id, seq)
),
dist AS (
    SELECT trip_id,
           coalesce(sum(6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)))), 0.0) AS distance
    FROM lg GROUP BY trip_id
),
firsts AS (
    SELECT trip_id, first(taxi_id ORDER BY seq) AS taxi_id,
           first(call_id ORDER BY seq) AS call_id, first(day_id ORDER BY seq) AS day_id
    FROM cp GROUP BY trip_id
),
trips AS (
    SELECT d.trip_id, f.taxi_id, f.call_id, f.day_id, d.distance
    FROM dist d JOIN firsts f USING (trip_id)
)
SELECT l.id AS call_type_id, l.description, count(*) AS trip_count, avg(t.distance) AS avg_distance
FROM trips t JOIN call_type l ON t.call_id = l.id
GROUP BY l.id, l.description
