SELECT * FROM ${export_row_copies} WHERE baseline_copies <> export_copies
