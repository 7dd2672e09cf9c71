"""Typed readers and writers: source tables, the model store, stream sources."""
