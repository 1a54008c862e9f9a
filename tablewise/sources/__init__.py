"""Readers and writers: declared table schemas, CSV and ZIP ingest, sinks."""
