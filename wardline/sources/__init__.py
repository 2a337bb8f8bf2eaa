"""Declared schemas, readers, sinks and the shared working folder."""
