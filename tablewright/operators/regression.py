"""Ordinary least squares on integer columns, solved exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablewright.functions.sqltext import quoted


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Regress ``target`` on ``features`` with an intercept; return None if there is no unique solution.

    The columns must hold 32-bit integers, and rows with nulls are dropped. All pairwise products are
    summed exactly in a single pass, so linearly dependent features are always detected and the result
    does not depend on partitioning.
    """
    terms = ["1L", *(f"bigint({quoted(name)})" for name in (*features, target))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sum_exprs = [
        f"coalesce(sum(CAST({terms[i]} * {terms[j]} AS DECIMAL(28, 0))), 0)"
        for i, j in pairs
    ]
    totals = df.dropna(subset=[*features, target]).selectExpr(*sum_exprs).first()
    moments = dict(zip(pairs, map(Fraction, totals), strict=True))
    solution = _solve_normal_equations(
        [
            [moments[min(i, j), max(i, j)] for j in range(len(terms))]
            for i in range(len(terms) - 1)
        ]
    )
    if solution is None:
        return None
    intercept, *weights = map(float, solution)
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination. The system is positive semi-definite, so a zero pivot means it is singular."""
    for index in range(len(matrix)):
        pivot = matrix[index][index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in matrix[index]]
        matrix = [
            [x - row[index] * y for x, y in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[index] = pivot_row
    return [row[-1] for row in matrix]
