"""Drilling phase timing by well and hole section."""
