-- Point rows failing each basic check.
WITH c AS (
    SELECT count(*) FILTER (WHERE timestamp_trip_id IS NULL) AS null_timestamp,
           count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS null_position,
           count(*) FILTER (WHERE missing_data IS NULL) AS flag_null,
           count(*) FILTER (WHERE missing_data = 'True') AS flag_true,
           count(*) FILTER (WHERE missing_data IS NOT NULL AND missing_data NOT IN ('True', 'False')) AS flag_other,
           count(*) FILTER (WHERE lon = 0 AND lat = 0) AS zero_position,
           count(*) FILTER (WHERE (lon IS NOT NULL AND (lon < -180 OR lon > 180))
                               OR (lat IS NOT NULL AND (lat < -90 OR lat > 90))) AS out_of_range,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_points)) AS repeated_row
    FROM gps_points
)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows FROM c
UNPIVOT (n_rows FOR check_name IN (null_timestamp, null_position, flag_null, flag_true, flag_other,
                                   zero_position, out_of_range, repeated_row))
