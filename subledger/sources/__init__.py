"""Readers for landed files and warehouse tables, and output sinks."""
