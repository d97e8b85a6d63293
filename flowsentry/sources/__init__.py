"""Batch sources and sinks: headed CSV readers, capture-to-message conversion, message publishing."""
