"""Sources for reading records and sinks for publishing tables."""
