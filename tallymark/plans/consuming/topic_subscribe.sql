SELECT topic, partition_id, record_offset, key_text, value_text FROM records WHERE topic = 'signals'
