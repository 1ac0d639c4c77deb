"""Daybook: a bank's ledger on Spark, from source CSV files to the monthly form 101."""

__version__ = "0.1.0"
