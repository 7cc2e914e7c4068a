-- Every row of the point table, the eight point columns.
SELECT trip_id, call_id, taxi_id, timestamp_trip_id, day_id, missing_data, lon, lat FROM gps_points
