-- One point per coordinate pair of each distinct whole-trip record.
WITH d AS (SELECT DISTINCT * FROM trip_records),
s AS (
    SELECT trip_id, taxi_id, call_type, day_type, missing_data, CASE WHEN regexp_full_match(regexp_replace(start_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(start_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS st,
           regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 1) AS lons,
           regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 2) AS lats
    FROM d
),
e AS (SELECT *, unnest(generate_series(1, len(lons))) AS i FROM s WHERE st IS NOT NULL)
SELECT trip_id, taxi_id, call_type, day_type, missing_data, CAST(i - 1 AS INTEGER) AS point_no,
       st + 15 * (i - 1) AS timestamp_trip_id,
       CASE WHEN regexp_full_match(regexp_replace(lons[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lons[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(regexp_replace(lats[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lats[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat
FROM e
