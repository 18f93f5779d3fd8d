"""Reusable DataFrame transformations and models used by the jobs."""
