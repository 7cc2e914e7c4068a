-- Trips and mean length per taxi from whole-trip records.
WITH d AS (SELECT DISTINCT * FROM trip_records),
s AS (
    SELECT trip_id, taxi_id,
           list_transform(regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 1), lambda x: CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS lons,
           list_transform(regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 2), lambda x: CASE WHEN regexp_full_match(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS lats
    FROM d WHERE missing_data = 'False'
),
pt AS (
    SELECT trip_id, taxi_id, CAST(len(lons) AS INTEGER) AS n_points,
           coalesce(list_sum(list_transform(range(1, len(lons)),
               lambda i: 6372.0 * atan2(sqrt(pow(cos(radians(lats[i + 1])) * sin(radians(lons[i + 1]) - radians(lons[i])), 2)
             + pow(cos(radians(lats[i])) * sin(radians(lats[i + 1])) - sin(radians(lats[i])) * cos(radians(lats[i + 1])) * cos(radians(lons[i + 1]) - radians(lons[i])), 2)),
             sin(radians(lats[i])) * sin(radians(lats[i + 1])) + cos(radians(lats[i])) * cos(radians(lats[i + 1])) * cos(radians(lons[i + 1]) - radians(lons[i]))))), 0.0) AS distance
    FROM s WHERE len(lons) >= 1
)
SELECT taxi_id, count(*) AS trip_count, avg(distance) AS avg_distance FROM pt GROUP BY taxi_id
