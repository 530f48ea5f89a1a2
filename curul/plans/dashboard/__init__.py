"""Panels for the plenary dashboard."""
