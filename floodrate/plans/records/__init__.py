"""Data quality checks, exports and portfolio analyses over the full policy table."""
