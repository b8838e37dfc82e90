"""Data quality checks for stored tables and for deliveries that have not been loaded yet."""
