"""Incremental updates to warehouse tables. All jobs in this package are idempotent."""
