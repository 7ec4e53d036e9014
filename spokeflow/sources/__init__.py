"""Data sources and sinks: schemas, readers, text files and tables with atomic commits."""
