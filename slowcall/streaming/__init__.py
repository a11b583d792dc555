"""Streaming jobs: table replay as landed files, checkpointed enrichment, windowed joins and counts."""
