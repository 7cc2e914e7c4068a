-- Per trip and hour of fix time: extent, length and first-seen taxi of its kept points.
WITH latest AS (
    SELECT * FROM gps_points WHERE timestamp_trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, timestamp_trip_id ORDER BY seq DESC) = 1
),
kept AS (SELECT * FROM latest WHERE missing_data = 'False' AND lon IS NOT NULL AND lat IS NOT NULL),
legs AS (
    SELECT *, timestamp_trip_id - (timestamp_trip_id % 3600 + 3600) % 3600 AS hour_start,
           lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM kept
    WINDOW w AS (PARTITION BY trip_id, timestamp_trip_id - (timestamp_trip_id % 3600 + 3600) % 3600 ORDER BY timestamp_trip_id)
)
SELECT trip_id, hour_start, count(*) AS n_points,
       min(timestamp_trip_id) AS first_ts, arg_min(lon, timestamp_trip_id) AS first_lon, arg_min(lat, timestamp_trip_id) AS first_lat,
       max(timestamp_trip_id) AS last_ts, arg_max(lon, timestamp_trip_id) AS last_lon, arg_max(lat, timestamp_trip_id) AS last_lat,
       coalesce(sum(6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)))), 0.0) AS km, min(seq) AS first_seq, first(taxi_id ORDER BY seq) AS taxi_id
FROM legs GROUP BY trip_id, hour_start
