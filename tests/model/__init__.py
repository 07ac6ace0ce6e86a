"""Brute-force reference implementations of the queries in plain Python. They share no code with the library.

Each function takes a ``Data`` instance and yields the expected rows for the query with the same name.
"""
