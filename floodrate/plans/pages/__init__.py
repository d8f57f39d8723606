"""Parse tables on published HTML pages into typed tables and machine-readable data dictionaries."""
