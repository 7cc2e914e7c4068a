-- Working shifts of each taxi: a break of more than four hours starts a new one.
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
ordered AS (
    SELECT *, max(t1) OVER (PARTITION BY taxi_id ORDER BY t0, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_since
    FROM trips WHERE taxi_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN free_since IS NULL OR t0 - free_since > 14400 THEN 1 ELSE 0 END)
              OVER (PARTITION BY taxi_id ORDER BY t0, trip_id ROWS UNBOUNDED PRECEDING) AS shift
    FROM ordered
)
SELECT taxi_id, min(t0) AS shift_start, max(t1) AS shift_end, count(*) AS n_trips,
       CAST(sum(greatest(t1 - greatest(t0, coalesce(free_since, t0)), 0)) AS BIGINT) AS busy_s, sum(distance) AS km
FROM numbered GROUP BY taxi_id, shift
