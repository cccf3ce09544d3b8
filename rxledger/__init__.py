"""Ingest a daily feed of drug-shortage notices with Spark, track its history and report on it."""

__version__ = "0.1.0"
