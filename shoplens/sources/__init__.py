"""Reading and writing the shop's data: landing tables, catalog tables and CSV landing."""

from shoplens.sources.landing import (LANDING, LandingTable, read_landing, landing_path, Shop)

__all__ = ["LANDING", "LandingTable", "read_landing", "landing_path", "Shop"]
