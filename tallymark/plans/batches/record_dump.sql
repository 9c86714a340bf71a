SELECT topic, partition_id, record_offset, line FROM records
