"""Sources and sinks: topic records, landing sets and catalog tables."""
