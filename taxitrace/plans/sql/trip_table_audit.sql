-- Trips on which the stored trip table and the points disagree.
WITH latest AS (
    SELECT * FROM gps_points WHERE timestamp_trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, timestamp_trip_id ORDER BY seq DESC) = 1
),
kept AS (SELECT * FROM latest WHERE missing_data = 'False' AND lon IS NOT NULL AND lat IS NOT NULL),
legs AS (
    SELECT *, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat FROM kept
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id)
),
trips AS (
    SELECT trip_id, first(taxi_id ORDER BY seq) AS taxi_id, min(timestamp_trip_id) AS t0, max(timestamp_trip_id) AS t1,
           coalesce(sum(6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)))), 0.0) AS distance
    FROM legs GROUP BY trip_id
),
both_sides AS (
    SELECT coalesce(s.trip_id, n.trip_id) AS trip_id, s.trip_id IS NOT NULL AS has_old, n.trip_id IS NOT NULL AS has_new,
           s.taxi_id AS stored_taxi_id, n.taxi_id AS new_taxi_id, s.distance AS stored_distance, n.distance AS new_distance
    FROM stored_trips s FULL JOIN trips n ON s.trip_id = n.trip_id
),
judged AS (
    SELECT trip_id, CASE
        WHEN NOT has_old THEN 'missing'
        WHEN NOT has_new AND trip_id IN (SELECT trip_id FROM gps_points) THEN 'incomplete'
        WHEN NOT has_new THEN 'no_points'
        WHEN stored_taxi_id IS DISTINCT FROM new_taxi_id THEN 'changed'
        WHEN isnan(stored_distance) <> isnan(new_distance) THEN 'changed'
        WHEN NOT isnan(new_distance) AND abs(stored_distance - new_distance) > 0.001 THEN 'changed'
        END AS status, stored_taxi_id, new_taxi_id, stored_distance, new_distance
    FROM both_sides
)
SELECT * FROM judged WHERE status IS NOT NULL
