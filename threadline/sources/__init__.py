"""Readers and writers: exported tables, landing, run state, versioned tables, files."""
