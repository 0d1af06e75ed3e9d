"""Shared column expressions for money, ratios, dates and business definitions."""
