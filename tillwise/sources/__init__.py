"""Readers and writers for input tables, order and request files, exports and persisted state."""
