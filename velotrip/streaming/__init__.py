"""Structured Streaming jobs over the live feed of finished trips."""
