"""Batch jobs: operators chained end to end, with their outputs written."""
