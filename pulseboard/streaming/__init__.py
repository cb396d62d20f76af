"""Structured Streaming forms of the jobs: sources, sinks, stateful operators."""
