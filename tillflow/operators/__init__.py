"""Reusable DataFrame operators shared by several queries."""
