"""Source schemas, readers, sinks and landing jobs."""
