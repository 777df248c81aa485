"""Streaming jobs that run until cutover and resume from their checkpoints after a restart."""
