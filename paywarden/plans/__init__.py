"""Monitoring logic as DataFrame transformations. They do not read from paths or depend on the system clock."""
