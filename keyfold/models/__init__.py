"""Spark MLlib models trained on the keyed tables and their history."""
