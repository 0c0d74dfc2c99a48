"""Inspect, validate and load the five feeds."""
