"""Turn linked, semi-structured records into tables on Spark, and keep those tables up to date."""

__version__ = "0.1.0"
