"""Training, tuning, persistence and inference for the four classifier families."""
