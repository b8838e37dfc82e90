"""Data sources and sinks: deliveries, the year-partitioned store and delimited text."""
