SELECT topic, partition_id, record_offset, key_text, value_text,
       encode(key_text) IS DISTINCT FROM record_key
           OR encode(value_text) IS DISTINCT FROM record_value AS repaired
FROM records
