-- One record per topic partition and offset.
SELECT DISTINCT ON (kafka_partition, kafka_offset) msg_key, value, kafka_partition, kafka_offset, kafka_ts
FROM gps_messages
