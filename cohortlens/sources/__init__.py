"""Typed sources and sinks: declared input schemas, table families, CSV and table outputs."""
