"""Restartable Structured Streaming jobs. Each stores its checkpoints and outputs under a single directory."""
