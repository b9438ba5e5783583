"""Continuous refresh of current-state tables from change-log streams."""
