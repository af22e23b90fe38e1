"""Nightly warehouse loads for a telecom ordering and billing system, on Spark."""

__version__ = "0.1.0"
