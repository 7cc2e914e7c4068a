-- Each trip's position every 15 seconds from its first point, interpolated over gaps of up to 600 seconds.
WITH latest AS (
    SELECT * FROM gps_points WHERE timestamp_trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, timestamp_trip_id ORDER BY seq DESC) = 1
),
kept AS (SELECT * FROM latest WHERE missing_data = 'False' AND lon IS NOT NULL AND lat IS NOT NULL),
paired AS (
    SELECT trip_id, timestamp_trip_id AS ts, lon, lat,
           lag(timestamp_trip_id) OVER w AS pts, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat,
           min(timestamp_trip_id) OVER (PARTITION BY trip_id) AS start
    FROM kept WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id)
),
speeds AS (
    SELECT *, coalesce(6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon))) / ((ts - pts) / 3600.0) > 250, false) AS fast
    FROM paired
),
steady AS (
    SELECT * FROM speeds
    QUALIFY NOT (fast AND coalesce(lead(fast) OVER (PARTITION BY trip_id ORDER BY ts), false))
),
legs AS (
    SELECT trip_id, start, ts, lon, lat, lead(ts) OVER w AS nts, lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat
    FROM steady WINDOW w AS (PARTITION BY trip_id ORDER BY ts)
),
steps AS (
    SELECT *, unnest(range(ts + (15 - (ts - start) % 15) % 15, CASE WHEN nts - ts <= 600 THEN nts ELSE ts + 1 END, 15)) AS t FROM legs
)
SELECT trip_id, t AS timestamp_trip_id,
       CASE WHEN t = ts THEN lon ELSE lon + (nlon - lon) * (t - ts) / (nts - ts) END AS lon,
       CASE WHEN t = ts THEN lat ELSE lat + (nlat - lat) * (t - ts) / (nts - ts) END AS lat,
       t = ts AS measured
FROM steps
