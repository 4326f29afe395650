"""Structured Streaming jobs: extract-line ingestion and churn scoring, both restartable
from their checkpoint without losing or repeating rows."""
