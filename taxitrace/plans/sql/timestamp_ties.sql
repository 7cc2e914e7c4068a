-- Trip timestamps reported at two or more positions.
SELECT trip_id, timestamp_trip_id, count(*) AS n_rows,
       count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END) AS n_positions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM gps_points WHERE timestamp_trip_id IS NOT NULL
GROUP BY trip_id, timestamp_trip_id
HAVING count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'lon': lon, 'lat': lat} END) >= 2
