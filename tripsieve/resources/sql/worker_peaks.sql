SELECT * EXCLUDE (sample_count) FROM ${counted_worker_peaks}
