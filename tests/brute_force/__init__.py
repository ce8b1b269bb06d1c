"""Pure Python reference implementations of the queries, processing one message or change at a time.

They share no code or declarations with the library, so a bug in either shows up as a mismatch.
"""
