"""Data sources and storage: schema definitions, extract readers and warehouse tables."""
