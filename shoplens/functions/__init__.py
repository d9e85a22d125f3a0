"""Column expressions shared by the shop's queries. All are built-in Spark expressions."""

from shoplens.functions.dates import microseconds, parse_date, year_month, month_index
from shoplens.functions.bands import age_group, AGE_BANDS
from shoplens.functions.rates import percent
from shoplens.functions.hashing import uniform_draw

__all__ = ["microseconds", "parse_date", "year_month", "month_index", "age_group", "AGE_BANDS",
           "percent", "uniform_draw"]
