"""Tests for the corpus operators. All texts, URLs and benchmark items are synthetic."""
