-- Departures per rank and hour beside the mean of the same hour one to four weeks earlier.
WITH starts AS (
    SELECT origin_stand, trip_id, CAST(trim(start_time) AS BIGINT) AS ts
    FROM trip_records WHERE origin_stand <> '' AND regexp_full_match(trim(start_time), '[+-]?[0-9]+')
),
counts AS (SELECT origin_stand, ts - ts % 3600 AS hour_start, count(DISTINCT trip_id) AS n FROM starts GROUP BY ALL),
span AS (SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour FROM counts),
hours AS (SELECT DISTINCT origin_stand, hour_start + k * 604800 AS hour_start FROM counts, range(5) AS w(k))
SELECT h.origin_stand, h.hour_start,
       CASE WHEN h.hour_start <= last_hour
            THEN coalesce((SELECT n FROM counts c WHERE c.origin_stand = h.origin_stand AND c.hour_start = h.hour_start), 0) END AS n_trips,
       CASE WHEN h.hour_start >= first_hour + 4 * 604800
            THEN coalesce((SELECT sum(n) FROM counts c WHERE c.origin_stand = h.origin_stand
                           AND c.hour_start IN (h.hour_start - 604800, h.hour_start - 1209600, h.hour_start - 1814400, h.hour_start - 2419200)), 0) / 4.0 END AS expected
FROM hours h, span WHERE h.hour_start <= last_hour + 604800
