"""Spark jobs that find suspicious health claims and duplicate prescriptions."""

__version__ = "0.1.0"
