"""Readers and writers."""

from urnestat.sources.tables import Tables

__all__ = ["Tables"]
