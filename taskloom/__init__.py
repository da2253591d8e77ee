"""Task analytics, delay prediction and assignment planning on Spark."""

__version__ = "0.1.0"
