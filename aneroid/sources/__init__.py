"""Sources and sinks: landed API responses, topics and stored tables."""
