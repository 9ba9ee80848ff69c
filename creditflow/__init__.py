"""Spark jobs that turn a lender's monthly credit register into its regulatory deliveries."""

__version__ = "0.1.0"
