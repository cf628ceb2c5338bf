"""Structured Streaming jobs. Each stores its outputs and checkpoints under one directory."""
