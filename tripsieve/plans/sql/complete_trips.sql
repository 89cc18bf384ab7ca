SELECT * FROM ${raw_trips} WHERE ${is_complete}
