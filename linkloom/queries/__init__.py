"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that publish output write it to a new scratch directory, then read it back and return it.
Use the jobs in ``linkloom.plans`` and ``linkloom.streaming`` to publish to a persistent destination.
"""
