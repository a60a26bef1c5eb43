"""Reusable DataFrame operators: latest per key, track islands, hub snapping, tariffs."""
