"""Streaming jobs that update warehouse tables as extracts arrive.

Rows may be out of order, months late or duplicated, so any watermark would drop data.
Job state is therefore stored in warehouse tables rather than in the executors' state store.
"""
