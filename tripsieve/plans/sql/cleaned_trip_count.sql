SELECT count(*) AS row_count FROM ${cleaned_trips}
