SELECT topic, kafka_partition, kafka_offset, service, env, account_id, region FROM dims
