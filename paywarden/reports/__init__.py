"""Analyst-facing reports: predefined SQL reports and filtered listings over the warehouse tables."""
