"""Sluiceway: load, clean, validate, publish and consume tables and topics with PySpark."""

__version__ = "0.1.0"
