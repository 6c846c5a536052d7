"""Structured Streaming jobs over keyed record feeds."""
