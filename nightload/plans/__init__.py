"""Warehouse loads, defined as DataFrame plans that transform staging extracts into published tables.

Steps shared between loads take DataFrames and a ``Staging``. Functions that take ``(spark, source)``
run a single step standalone against a staging directory. Those that write output also accept a
warehouse directory, which defaults to a scratch directory.
"""
