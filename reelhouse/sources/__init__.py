"""Inputs, CSV ingest and export, the append-only lookup log and the warehouse."""
