"""Reusable column expressions for text, dates, monetary values and CSV fields."""
