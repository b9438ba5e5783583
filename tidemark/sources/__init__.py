"""Readers and writers: change logs, current-state tables, landing metadata."""
