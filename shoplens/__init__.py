"""shoplens: analytics for an online shop's landing data, written as Spark DataFrame jobs.

The package loads the shop's landing tables (members, catalog, orders, order lines,
storefront events and a side table of taxi trips), refreshes bronze and silver tables,
and answers the shop's questions -- why sales fell, which accounts hoard carts, what
grows -- as lazy DataFrames that Spark plans and runs at any scale.

Layout:
    functions/  column expressions (date parsing, age bands, exact percentages, hashing)
    operators/  reusable DataFrame operators (de-duplication, joins, ranking, medians,
                change detection, sketches, cohort traits)
    sources/    reading and writing: landing tables, catalog tables, CSV landing area
    plans/      the shop's queries, grouped by question, each beside its reference SQL
    streaming/  Structured Streaming jobs that keep silver tables and dashboards current
    jobs.py     one entry per query taking (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
