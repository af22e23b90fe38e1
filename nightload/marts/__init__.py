"""Data marts for sales, subscriptions, prices and customers, built with the same business rules as the load jobs."""
