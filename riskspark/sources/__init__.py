"""Readers and writers for tables, CSV exports, JSON requests and persisted state."""
