-- Trips more than twice as long as the median between the same two cells, where at least five went.
WITH d AS (
    SELECT * FROM trip_records WHERE missing_data = 'False' AND len(regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]')) > 0
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY len(regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]')) DESC, polyline DESC, taxi_id) = 1
),
s AS (
    SELECT trip_id, taxi_id,
           list_transform(regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 1), lambda x: CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS lons,
           list_transform(regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 2), lambda x: CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS lats
    FROM d WHERE missing_data = 'False'
),
pt AS (
    SELECT trip_id, taxi_id, lons, lats, CAST(len(lons) AS INTEGER) AS n_points,
           coalesce(list_sum(list_transform(range(1, len(lons)),
               lambda i: 6372.0 * atan2(sqrt(pow(cos(radians(lats[i + 1])) * sin(radians(lons[i + 1]) - radians(lons[i])), 2)
             + pow(cos(radians(lats[i])) * sin(radians(lats[i + 1])) - sin(radians(lats[i])) * cos(radians(lats[i + 1])) * cos(radians(lons[i + 1]) - radians(lons[i])), 2)),
             sin(radians(lats[i])) * sin(radians(lats[i + 1])) + cos(radians(lats[i])) * cos(radians(lats[i + 1])) * cos(radians(lons[i + 1]) - radians(lons[i]))))), 0.0) AS distance
    FROM s WHERE len(lons) >= 1
),
cells AS (
    SELECT trip_id, taxi_id, CAST(floor(lons[1] * 100) AS BIGINT) AS from_x, CAST(floor(lats[1] * 100) AS BIGINT) AS from_y,
           CAST(floor(lons[-1] * 100) AS BIGINT) AS to_x, CAST(floor(lats[-1] * 100) AS BIGINT) AS to_y, distance AS km
    FROM pt
),
peers AS (
    SELECT trip_id, taxi_id, from_x, from_y, to_x, to_y, count(*) OVER w AS n_peers, km, median(km) OVER w AS usual_km
    FROM cells WINDOW w AS (PARTITION BY from_x, from_y, to_x, to_y)
)
SELECT * FROM peers WHERE n_peers >= 5 AND km > 2 * usual_km
