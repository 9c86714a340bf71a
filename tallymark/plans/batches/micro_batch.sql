SELECT topic, partition_id, record_offset, batch_5 AS batch_id FROM batched
