-- Per trip with a complete point: first-seen taxi, complete points, first and last fix time, duration, length, mean speed.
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
    SELECT trip_id, first(taxi_id ORDER BY seq) AS taxi_id, count(*) AS n_points,
           min(timestamp_trip_id) AS first_ts, max(timestamp_trip_id) AS last_ts
    FROM cp GROUP BY trip_id
)
SELECT a.trip_id, a.taxi_id, a.n_points, a.first_ts, a.last_ts, a.last_ts - a.first_ts AS duration_s, d.distance,
       CASE WHEN a.last_ts > a.first_ts THEN d.distance * 3600.0 / (a.last_ts - a.first_ts) END AS avg_speed_kmh
FROM agg a JOIN dist d USING (trip_id)
