"""Data quality audits for landed data and warehouse tables."""
