"""Approximate aggregates, pre-filters and samples that avoid a full scan of the archive."""
