"""Candidates, elected members, and their CV and public registry data."""
