-- Stored points written back as wire lines.
SELECT seq,
       concat_ws(',', coalesce(trip_id, ''), coalesce(call_id, ''), '', '', coalesce(taxi_id, ''),
                 coalesce(CAST(timestamp_trip_id AS VARCHAR), ''), coalesce(day_id, ''),
                 coalesce(missing_data, ''),
                 '"[' || coalesce(printf('%.6f', lon), '') || ', ' || coalesce(printf('%.6f', lat), '') || ']"') AS value
FROM gps_points
