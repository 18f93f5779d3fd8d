"""Distributed execution helpers: size-aware joins, ranking within large groups, and staging."""
