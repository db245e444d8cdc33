"""Table storage and I/O: schemas, table folders and shared scratch space."""
