"""Inventory domain logic for raw CSV reports, stock reading feeds and the stock register."""
