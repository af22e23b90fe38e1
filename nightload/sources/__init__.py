"""Data sources and sinks: staging extracts, warehouse tables, databases and scratch storage."""
