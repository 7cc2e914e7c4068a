-- Lines a dialect cannot parse, with the reason.
WITH tk AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value,
           string_split(regexp_replace(coalesce(value, ''), ',+$', ''), ',') AS pt,
           string_split(regexp_replace(translate(coalesce(value, ''), '"[]', ''), ',+$', ''), ',') AS st
    FROM gps_messages
),
vals AS (
    SELECT *,
           pt[1] AS p_trip_id, pt[2] AS p_call_id, pt[5] AS p_taxi_id, CASE WHEN regexp_full_match(regexp_replace(pt[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(pt[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS p_ts,
           pt[7] AS p_day_id, pt[8] AS p_missing_data,
           CASE WHEN regexp_full_match(regexp_replace(translate(pt[9], '"[]', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(translate(pt[9], '"[]', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS p_lon,
           CASE WHEN regexp_full_match(regexp_replace(translate(pt[10], '"[]', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(translate(pt[10], '"[]', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS p_lat,
           st[1] AS s_trip_id, st[2] AS s_call_id, st[5] AS s_taxi_id, CASE WHEN regexp_full_match(regexp_replace(st[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(st[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS s_ts,
           st[7] AS s_day_id, st[8] AS s_missing_data,
           CASE WHEN regexp_full_match(regexp_replace(st[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(st[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS s_lon, CASE WHEN regexp_full_match(regexp_replace(st[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(st[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS s_lat
    FROM tk
),
parsed AS (
    SELECT *,
           CASE WHEN len(pt) < 10 THEN 'too_few_tokens'
                WHEN p_ts IS NULL THEN 'bad_timestamp'
                WHEN p_lon IS NULL OR p_lat IS NULL THEN 'bad_coordinate' END AS p_reason,
           CASE WHEN len(st) <> 10 THEN 'wrong_token_count'
                WHEN s_ts IS NULL THEN 'bad_timestamp'
                WHEN s_lon IS NULL OR s_lat IS NULL THEN 'bad_coordinate' END AS s_reason
    FROM vals
)
SELECT kafka_partition, kafka_offset, 'positional' AS dialect, p_reason AS reason, value
FROM parsed WHERE p_reason IS NOT NULL
UNION ALL
SELECT kafka_partition, kafka_offset, 'sanitized' AS dialect, s_reason AS reason, value
FROM parsed WHERE s_reason IS NOT NULL
