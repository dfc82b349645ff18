"""Footage drilled per day."""
