"""Storage layer: Parquet tables, the warehouse that groups them, and scratch space."""
