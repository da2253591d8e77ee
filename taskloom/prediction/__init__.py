"""Training, persistence, scoring and evaluation of task delay models."""
