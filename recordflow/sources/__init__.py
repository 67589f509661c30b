"""Data sources and sinks: raw files, input tables and warehouse tables."""
