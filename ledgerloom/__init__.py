"""Billing, contract and revenue-subledger analytics on Apache Spark."""

__version__ = "0.1.0"
