-- Rows that arrived after a row taken later in time, per trip.
WITH r AS (SELECT trip_id, timestamp_trip_id AS ts, seq FROM gps_points WHERE timestamp_trip_id IS NOT NULL),
m AS (
    SELECT *, max(ts) OVER (PARTITION BY trip_id ORDER BY seq
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM r
)
SELECT trip_id, count(*) AS n_rows, count(*) FILTER (WHERE before > ts) AS n_late,
       max(before - ts) FILTER (WHERE before > ts) AS max_lag_s
FROM m GROUP BY trip_id HAVING count(*) FILTER (WHERE before > ts) > 0
