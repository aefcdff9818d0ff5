"""Structured Streaming jobs: landing the pick log and live KPI tables."""
