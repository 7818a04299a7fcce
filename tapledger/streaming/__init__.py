"""Structured Streaming jobs. Each stores its output and checkpoints under one path and resumes from it on restart."""
