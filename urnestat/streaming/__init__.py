"""Structured Streaming jobs: election-night station feed and crime facts."""
