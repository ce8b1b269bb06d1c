"""Definitions that jobs use to build their DataFrames: tables, mappings and the built-in catalog."""
