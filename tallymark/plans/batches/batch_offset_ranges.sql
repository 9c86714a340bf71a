SELECT batch_id, topic, partition_id, from_offset, end_offset, n_records FROM batch_ranges
