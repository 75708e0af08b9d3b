"""Readers and writers for landing files, CSV, Word documents and warehouse tables."""
