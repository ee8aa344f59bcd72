"""Data sources and sinks: raw JSON, Parquet inputs and warehouse tables."""
