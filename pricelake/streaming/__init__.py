"""Structured Streaming jobs. All jobs keep late-arriving rows and resume from their checkpoints."""
