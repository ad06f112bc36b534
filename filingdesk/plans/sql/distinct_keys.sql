SELECT DISTINCT * FROM ${union_keys}
