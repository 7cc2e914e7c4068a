-- One wire message per coordinate pair of each distinct whole-trip record.
WITH d AS (SELECT DISTINCT * FROM trip_records),
s AS (
    SELECT * EXCLUDE (polyline), CASE WHEN regexp_full_match(regexp_replace(start_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(start_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS st,
           regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 1) AS lons,
           regexp_extract_all(polyline, '\[([^\[\],]*),([^\[\],]*)\]', 2) AS lats
    FROM d
),
e AS (SELECT *, unnest(generate_series(1, len(lons))) AS i FROM s WHERE st IS NOT NULL)
SELECT taxi_id AS msg_key,
       concat(trip_id, ',', call_type, ',', origin_call, ',', origin_stand, ',', taxi_id, ',', st + 15 * (i - 1), ',', day_type, ',', missing_data,
              ',"[', regexp_replace(lons[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ', ', regexp_replace(lats[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ']"') AS value,
       st + 15 * (i - 1) AS timestamp_trip_id
FROM e
