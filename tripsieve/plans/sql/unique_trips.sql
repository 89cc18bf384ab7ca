SELECT DISTINCT * EXCLUDE (file_month) FROM ${complete_trips}
