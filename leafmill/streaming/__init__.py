"""Incremental and streaming jobs: results kept current as files land."""
