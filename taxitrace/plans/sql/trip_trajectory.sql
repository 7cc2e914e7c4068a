-- Each trip as its ordered list of complete points.
WITH cp AS (SELECT * FROM gps_points WHERE missing_data = 'False' AND timestamp_trip_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)
SELECT trip_id, CAST(count(*) AS INTEGER) AS n_points,
       min(timestamp_trip_id) AS first_ts, max(timestamp_trip_id) AS last_ts,
       list({'ts': timestamp_trip_id, 'lon': lon, 'lat': lat, 'seq': seq}
            ORDER BY timestamp_trip_id, seq, lon, lat) AS points
FROM cp GROUP BY trip_id
