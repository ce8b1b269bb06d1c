"""Numeric and currency expressions."""

import sys


def finite_or_null(number: str) -> str:
    """Return the double unchanged, or null if it is NaN or infinite."""
    return f"CASE WHEN abs({number}) <= {sys.float_info.max!r} THEN {number} END"


def to_minor_units(amount: str, scale_factor: int) -> str:
    """Convert an amount to an integer number of minor units, rounding half away from zero."""
    return f"CAST(round({amount} * {scale_factor}) AS bigint)"


def overflows_cents(amount: str) -> str:
    """Check whether an amount overflows a 64-bit integer when converted to cents. Never returns null."""
    return f"coalesce(abs({amount} * 100) >= {float(2**63)!r}, false)"


def to_cents(amount: str) -> str:
    """Convert an amount to cents, treating null as 0. Sums of cents are exact regardless of aggregation order."""
    return f"coalesce({to_minor_units(amount, 100)}, 0)"
