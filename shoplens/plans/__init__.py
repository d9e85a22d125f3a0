"""The shop's queries, grouped by the question they answer.

Each function takes landing DataFrames (and parameters) and returns a lazy DataFrame.
Where a query's result can be stated in plain SQL, the module keeps that SQL beside the
function as a ``*_SQL`` constant, written for DuckDB over the landing tables; the tests
run both and compare.
"""
