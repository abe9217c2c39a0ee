"""Polynomial feature expansion as generated product columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F


def monomials(n_inputs: int, degree: int, include_bias: bool = True) -> list[tuple[int, ...]]:
    """Index tuples of all monomials up to ``degree``: bias, then by degree,
    each degree in lexicographic order (``x1*x1, x1*x2, ..., x5*x5``)."""
    out: list[tuple[int, ...]] = [()] if include_bias else []
    for k in range(1, degree + 1):
        out += list(combinations_with_replacement(range(n_inputs), k))
    return out


def monomial_columns(
    inputs: Sequence[str], degree: int, include_bias: bool = True
) -> list[Column]:
    """One product column per monomial; 6, 21 and 56 columns for 5 inputs."""
    cols = []
    for idx in monomials(len(inputs), degree, include_bias):
        expr = F.lit(1.0)
        for i in idx:
            expr = expr * F.col(inputs[i])
        cols.append(expr)
    return cols


def polynomial_array(inputs: Sequence[str], degree: int, include_bias: bool = True) -> Column:
    """All monomials as one ``array<double>`` column."""
    return F.array(*monomial_columns(inputs, degree, include_bias))
