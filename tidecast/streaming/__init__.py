"""Streaming forms of the jobs: file or topic streams, state and keyed sinks."""
