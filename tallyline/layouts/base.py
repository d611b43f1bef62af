"""Line parsing and validation shared by all layouts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, format_string, when

VALID, MALFORMED = "valid", "malformed"


class MalformedLineError(ValueError):
    """Raised when a job in strict mode encounters a line that does not match its layout."""


def first_failure_reason(line: Column, **checks: Column) -> Column:
    """Return ``empty`` for a null or empty line, otherwise the name of the first true check, or null if there is none."""
    reason = when(line.isNull() | (line == ""), "empty")
    for name, failure_condition in checks.items():
        reason = reason.when(failure_condition, name)
    return reason


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a `Layout.parse` result."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows of a `Layout.parse` result."""
    return parsed_df.filter(F.col("reason").isNotNull())


def with_validation_status(parsed_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column. Partitioning a write by it separates malformed lines in the same pass and commit."""
    return parsed_df.withColumn(
        "verdict", when(F.col("reason").isNull(), VALID).otherwise(MALFORMED)
    )


@dataclass(frozen=True)
class Layout:
    """A line format. ``add_fields`` takes a DataFrame and its line column, and implements `parse`."""

    name: str
    add_fields: Callable[[DataFrame, Column], DataFrame]

    def parse(self, lines: DataFrame, col: str = "value") -> DataFrame:
        """Add the typed fields of each line and its failure ``reason``, which is null for valid lines."""
        return self.add_fields(lines, F.col(col))

    def table(
        self, lines: DataFrame, col: str = "value", strict: bool = False
    ) -> DataFrame:
        """Replace the line column with its typed fields.

        Malformed lines are dropped. With ``strict``, any action that reads one fails with an error quoting the line.
        """
        parsed_df = self.parse(lines, col)
        if not strict:
            return filter_valid_rows(parsed_df).drop(col)
        message = format_string(f"malformed {self.name} line (%s): '%s'", "reason", col)
        # In a projection the check would be pruned whenever its column is unused; a filter always runs.
        return parsed_df.filter(
            assert_true(F.col("reason").isNull(), message).isNull()
        ).drop(col, "reason")

    def screen(
        self, lines: DataFrame, columns: Sequence[str], col: str = "value"
    ) -> DataFrame:
        """Parse lines and select ``columns``, ``reason`` and the raw text, which is null for valid lines."""
        malformed_line = when(F.col("reason").isNotNull(), F.col(col))
        return self.parse(lines, col).select(
            *columns, "reason", malformed_line.alias(col)
        )

    def require_valid(self, parsed_df: DataFrame, col: str = "value") -> None:
        """Fail fast if a `parse` result contains a malformed line, so that nothing is written."""
        malformed_row = rejected(parsed_df).select("reason", col).first()
        if malformed_row:
            raise MalformedLineError(
                f"malformed {self.name} line ({malformed_row.reason}): {malformed_row[col]!r}"
            )

    def forbidding(self, separator: str, field: str) -> Layout:
        """Return a copy of this layout that also rejects lines whose ``field`` contains a downstream job's separator."""

        def add_fields(lines: DataFrame, line: Column) -> DataFrame:
            separator_reason = when(
                F.col(field).contains(separator), "separator_in_field"
            )
            return self.add_fields(lines, line).withColumn(
                "reason", coalesce("reason", separator_reason)
            )

        return Layout(self.name, add_fields)
