"""Readers for the indicator file, its lookups and raw CSV deliveries."""
