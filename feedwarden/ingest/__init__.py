"""Ingestion of raw polls into stored tables: the loader, the store, backfills and dry runs."""
