"""Data sources and sinks: datasets, the store, log files and databases."""
