-- Points enriched with the lookup states in force when written.
WITH ch AS (SELECT DISTINCT lookup_name, id, description, changed_at FROM lookup_changes),
cc AS (SELECT * FROM ch WHERE lookup_name = 'call_type'),
dc AS (SELECT * FROM ch WHERE lookup_name = 'day_type'),
withcall AS (
    SELECT p.*, c.description AS call_desc
    FROM gps_points p ASOF JOIN cc c ON p.call_id = c.id AND p.written_at >= c.changed_at
)
SELECT w.trip_id, w.call_desc AS call_id, w.taxi_id, w.timestamp_trip_id, d.description AS day_id,
       w.missing_data, w.lon, w.lat, w.seq, w.written_at
FROM withcall w ASOF JOIN dc d ON w.day_id = d.id AND w.written_at >= d.changed_at
