"""Readers of the landed tables and keyed writers of the project's own tables."""
