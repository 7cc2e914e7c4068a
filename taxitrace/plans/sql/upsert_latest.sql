-- Latest write per (trip_id, timestamp_trip_id) of the point log.
SELECT trip_id, call_id, taxi_id, timestamp_trip_id, day_id, missing_data, lon, lat, seq, written_at
FROM gps_points WHERE timestamp_trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, timestamp_trip_id ORDER BY seq DESC) = 1
