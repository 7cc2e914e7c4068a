-- Legs between consecutive complete points of each trip.
WITH cp AS (SELECT * FROM gps_points WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
o AS (
    SELECT trip_id, timestamp_trip_id AS ts, seq, lon, lat,
           row_number() OVER w AS pos,
           lag(timestamp_trip_id) OVER w AS pts, lag(seq) OVER w AS pseq,
           lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM cp
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id, seq)
)
SELECT trip_id, CAST(pos - 1 AS INTEGER) AS leg_no, pts AS from_ts, ts AS to_ts,
       pseq AS from_seq, seq AS to_seq,
       6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon))) AS leg_km
FROM o WHERE pos > 1
