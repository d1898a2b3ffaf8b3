"""Sources and sinks: the change feed, the raw logs and versioned tables."""
