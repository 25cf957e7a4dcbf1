"""Readers for the raw inputs: tables, the telemetry stream and lake text."""
