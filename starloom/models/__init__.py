"""Training, tuning, persistence and evaluation of rating prediction models."""
