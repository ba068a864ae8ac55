"""Runnable plans: named queries over a data folder and the batch and stream jobs."""
