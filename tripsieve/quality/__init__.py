"""Data quality reports on the raw trips and the effects of cleaning."""
