"""Rig activity and time accounting."""
