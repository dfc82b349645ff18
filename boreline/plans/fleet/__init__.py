"""Benchmarks across all wells."""
