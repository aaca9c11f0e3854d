"""Training, scoring, persistence and analysis for the return classifier."""
