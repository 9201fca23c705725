"""Corrections and summaries fitted to historical forecasts and observations.

Every fitted model is a small table, so it can be stored, inspected and joined like any other.
"""
