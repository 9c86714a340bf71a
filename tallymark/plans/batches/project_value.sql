SELECT value_text, 1::BIGINT AS n FROM records
