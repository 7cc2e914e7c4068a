-- Legs, km and mean speed per cell of a hundredth of a degree and UTC hour.
WITH latest AS (
    SELECT * FROM gps_points WHERE timestamp_trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, timestamp_trip_id ORDER BY seq DESC) = 1
),
kept AS (SELECT * FROM latest WHERE missing_data = 'False' AND lon IS NOT NULL AND lat IS NOT NULL),
paired AS (
    SELECT timestamp_trip_id AS ts, lon, lat,
           lag(timestamp_trip_id) OVER w AS pts, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM kept WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_trip_id)
),
legs AS (
    SELECT CAST(floor(plon * 100) AS BIGINT) AS cell_x, CAST(floor(plat * 100) AS BIGINT) AS cell_y,
           CAST((pts % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour, ts - pts AS seconds,
           6372.0 * atan2(sqrt(pow(cos(radians(lat)) * sin(radians(lon) - radians(plon)), 2)
             + pow(cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon)), 2)),
             sin(radians(plat)) * sin(radians(lat)) + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon))) AS km
    FROM paired WHERE pts IS NOT NULL
)
SELECT cell_x, cell_y, hour, count(*) AS n_legs, sum(km) AS km, sum(km) / (sum(seconds) / 3600.0) AS mean_kmh
FROM legs WHERE km / (seconds / 3600.0) <= 250 GROUP BY ALL
