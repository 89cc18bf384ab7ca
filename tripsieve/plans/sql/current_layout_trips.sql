SELECT * EXCLUDE (source_table) FROM ${conformed_trips} WHERE source_table = 'trips'
