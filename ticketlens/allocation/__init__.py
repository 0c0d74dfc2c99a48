"""Assign tickets to engineers and authors, subject to skill and capacity constraints."""
