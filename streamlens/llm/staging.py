"""Intermediate tables of the training-data jobs."""

from streamlens.sources.staging import staged

__all__ = ["staged"]
