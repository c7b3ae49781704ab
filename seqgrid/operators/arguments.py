"""Operator argument validation, performed while the query plan is built."""

from __future__ import annotations


def require_at_least(minimum: int, **arguments: int) -> None:
    """Raise ``ValueError`` unless every argument is an integer greater than or equal to ``minimum``."""
    for name, value in arguments.items():
        if not isinstance(value, int) or value < minimum:
            raise ValueError(
                f"{name} must be a whole number of at least {minimum}, got {value!r}"
            )
