"""Readers and writers for input tables, raw files and the versioned output store."""
