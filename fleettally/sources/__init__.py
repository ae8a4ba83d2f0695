"""I/O for datasets, Parquet outputs, the document collection and scratch space."""
