"""Streaming and incremental forms of the jobs: each is restartable from saved progress."""
