"""Data sources and sinks: input files, topics, journals and stored tables."""
