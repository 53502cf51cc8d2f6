"""Summarize the physical plan properties that affect performance at scale."""

from __future__ import annotations

import contextlib
import io
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """A DataFrame's ``explain("formatted")`` output, parsed for programmatic checks."""

    text: str

    @classmethod
    def of(cls, df: DataFrame) -> PlanSummary:
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain("formatted")
        return cls(output.getvalue())

    @property
    def operators(self) -> list[str]:
        return re.findall(r"^\(\d+\) (\w+)", self.text, re.MULTILINE)

    @property
    def shuffles(self) -> int:
        return self.operators.count("Exchange")

    @property
    def pushed_filters(self) -> str:
        return ", ".join(
            re.findall(r"^PushedFilters: \[(.*)\]", self.text, re.MULTILINE)
        )

    @property
    def scanned_fields(self) -> set[str]:
        """Names of the columns and nested fields that the scans read."""
        schemas = re.findall(r"^ReadSchema: (.*)", self.text, re.MULTILINE)
        return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}

    @property
    def runs_python(self) -> bool:
        return any(
            re.search("Python|Pandas|InArrow", operator) for operator in self.operators
        )

    @property
    def pairs_all_rows(self) -> bool:
        return bool(
            {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(self.operators)
        )

    def __str__(self) -> str:
        return (
            f"{self.text.rstrip()}\n\nShuffles: {self.shuffles}\nFields read: {len(self.scanned_fields)}\n"
            f"Pushed filters: {self.pushed_filters or 'none'}\nRuns Python: {self.runs_python}\n"
            f"Pairs all rows: {self.pairs_all_rows}"
        )
