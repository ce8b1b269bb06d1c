"""Reports on documents, keyed tables and their change history, implemented as DataFrame transformations."""
