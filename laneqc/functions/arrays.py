"""Helpers for SQL higher-order expressions over arrays held in one row."""

from __future__ import annotations


def let(value: str, name: str, body: str) -> str:
    """SQL text that binds ``value`` to the lambda variable ``name`` inside ``body``.

    The value is computed once per row.  Writing the same array as a column
    and referring to it inside lambdas would let the optimizer inline its
    definition into every element access, recomputing it per element.
    """
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"
