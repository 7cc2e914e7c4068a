-- Complete points: flag exactly 'False', time and position present.
SELECT trip_id, taxi_id, timestamp_trip_id, lon, lat, seq
FROM gps_points
WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
