"""Smoothed sensor channels by depth."""
