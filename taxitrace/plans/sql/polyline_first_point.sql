-- First longitude and latitude of each whole-trip record.
WITH s AS (
    SELECT *, string_split(translate(polyline, '"[]', ' '), ',') AS parts FROM trip_records
),
v AS (
    SELECT trip_id, call_type, taxi_id, start_time, day_type, missing_data,
           CASE WHEN regexp_full_match(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat
    FROM s
)
SELECT * FROM v WHERE lon IS NOT NULL AND lat IS NOT NULL
