"""Structured Streaming jobs that apply the batch plans to data as it arrives."""
