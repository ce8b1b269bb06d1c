"""Transform streams of nested JSON documents into keyed tables and their change history with Spark."""

__version__ = "0.1.0"
