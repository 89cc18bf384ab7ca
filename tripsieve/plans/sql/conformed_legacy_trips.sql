SELECT * EXCLUDE (source_table, file_month) FROM ${conformed_trips} WHERE source_table = 'trips_legacy'
