"""Readers for input tables, landed API responses and the live API."""
