"""Readers and writers for landed pages, warehouse tables, snapshots, CSV files and scratch storage."""
