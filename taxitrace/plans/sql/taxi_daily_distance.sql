-- Trips, total and mean km per taxi and UTC day of the trip's first complete fix.
WITH cp AS (SELECT * FROM gps_points WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
lg AS (
    SELECT trip_id, lon, lat, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM cp
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id, seq)
),
dist AS (
    SELECT trip_id,
           coalesce(sum(6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)))), 0.0) AS distance
    FROM lg GROUP BY trip_id
),
agg AS (
    SELECT trip_id, first(taxi_id ORDER BY seq) AS taxi_id, min(timestamp_trip_id) AS first_ts
    FROM cp GROUP BY trip_id
)
SELECT a.taxi_id, CAST(DATE '1970-01-01' + CAST(floor(a.first_ts / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS trip_count, sum(d.distance) AS total_distance, avg(d.distance) AS avg_distance
FROM agg a JOIN dist d USING (trip_id)
GROUP BY 1, 2
