"""Data sources and sinks: schemas, input tables, CSV extracts, exports and persisted tables."""
