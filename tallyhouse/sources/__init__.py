"""Data sources and sinks: delivered files, input tables and the warehouse."""
