"""Warehouse plans: the in-memory model, the restartable load and the jobs."""
