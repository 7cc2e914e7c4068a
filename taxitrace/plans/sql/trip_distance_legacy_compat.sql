-- Trip length with last-wins ties, swapped axes and folded legs.
WITH cp AS (SELECT * FROM gps_points WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
kept AS (
    SELECT * FROM cp
    QUALIFY row_number() OVER (PARTITION BY trip_id, timestamp_trip_id ORDER BY seq DESC) = 1
),
lg AS (
    SELECT trip_id, lon, lat, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM kept
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id, seq)
),
dist AS (
    SELECT trip_id,
           coalesce(sum(6372.0 * atan2(sqrt(pow(cos(radians(lon)) * sin(radians(lat) - radians(plat)), 2)
             + pow(cos(radians(plon)) * sin(radians(lon)) - sin(radians(plon)) * cos(radians(lon)) * cos(radians(lat) - radians(plat)), 2)),
             abs(sin(radians(plon)) * sin(radians(lon)) + cos(radians(plon)) * cos(radians(lon)) * cos(radians(lat) - radians(plat))))), 0.0) AS distance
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
SELECT trip_id, taxi_id, distance FROM trips
