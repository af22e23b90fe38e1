"""The sales fact table, its history, and raw order item loads."""
