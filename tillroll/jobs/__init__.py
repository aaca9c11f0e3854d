"""Batch jobs that are run by the CLI and write their results to an output directory."""
