"""Sinks: text output that replaces earlier output, and audit fan-out."""
