"""Readers and writers at the edges of the pipeline: landed tables, dimension
files, topic records and the NDJSON landing sink."""
