-- Legs between consecutive complete points that move with no time elapsed or faster than 250 km/h.
WITH cp AS (SELECT * FROM gps_points WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
lg AS (
    SELECT trip_id,
           lag(timestamp_trip_id) OVER w AS from_ts, timestamp_trip_id AS to_ts,
           lag(seq) OVER w AS from_seq, seq AS to_seq,
           lon, lat, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM cp
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id, seq)
),
legs AS (
    SELECT trip_id, from_ts, to_ts, from_seq, to_seq,
           6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon))) AS leg_km,
           to_ts - from_ts AS seconds
    FROM lg WHERE plon IS NOT NULL
),
speeds AS (
    SELECT *, CASE WHEN seconds > 0 THEN leg_km * 3600.0 / seconds END AS speed_kmh FROM legs
)
SELECT trip_id, from_ts, to_ts, from_seq, to_seq, leg_km, seconds, speed_kmh,
       CASE WHEN seconds = 0 THEN 'no_time' ELSE 'too_fast' END AS reason
FROM speeds
WHERE leg_km > 0 AND (seconds = 0 OR speed_kmh > 250.0)
