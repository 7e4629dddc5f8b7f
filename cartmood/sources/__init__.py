"""Data I/O: schema definitions, input tables, exports and persisted state."""
