"""Data sources and sinks: input datasets, landed text files and warehouse tables."""
