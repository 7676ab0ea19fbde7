"""Recruiting reports across all sources."""
