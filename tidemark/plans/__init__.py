"""Composite jobs: key-change repair, the whole refresh, bootstrap, replay."""
