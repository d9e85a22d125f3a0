"""Intermediate tables in the shared work folder."""

from shoplens.sources.tables import written

__all__ = ["written"]
