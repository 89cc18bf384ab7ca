"""Models of the cleaned trips, trained on distributed aggregates without collecting individual rows."""
