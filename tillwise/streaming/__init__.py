"""Streaming jobs that process files incrementally and resume after a restart."""
