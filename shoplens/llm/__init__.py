"""Operators that turn raw documents into training data.

Each module holds one operator working on any DataFrame of documents; ``queries`` applies
them to a folder that holds a ``documents`` table.
"""
