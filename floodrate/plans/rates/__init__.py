"""Rate levels under the legacy rating method, by census tract and flood zone."""
