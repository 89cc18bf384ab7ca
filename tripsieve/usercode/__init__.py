"""Run user-defined Python functions on rows, columns or batches. The standard job does not need this package."""
