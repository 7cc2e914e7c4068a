-- Trips whose rows name more than one taxi.
SELECT trip_id, count(DISTINCT taxi_id) AS n_taxis, list_sort(list(DISTINCT taxi_id)) AS taxi_ids,
       first(taxi_id ORDER BY seq) AS first_taxi_id
FROM gps_points WHERE taxi_id IS NOT NULL
GROUP BY trip_id HAVING count(DISTINCT taxi_id) >= 2
