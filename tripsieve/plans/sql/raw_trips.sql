SELECT * EXCLUDE (source_table) FROM ${conformed_trips}
