"""Persisted tables that are updated incrementally as monthly files arrive or are corrected."""
