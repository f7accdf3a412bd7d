"""Analyses that build on word counts: per collection, per hour and per file."""
