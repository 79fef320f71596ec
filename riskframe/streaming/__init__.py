"""Structured Streaming pipelines that can be stopped at any time and resumed from their checkpoints."""
