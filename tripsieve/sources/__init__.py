"""Readers and writers for trip files, zone CSVs, logs, output directories and versioned tables."""
