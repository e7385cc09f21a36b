"""Split input into valid rows and quarantined rows with a rejection reason."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StructType

from starsieve.functions.sql import quote, text

QUARANTINE = "quarantine"
TABLE = "table"


@dataclass(frozen=True)
class Screened:
    """Validation results, where ``reason`` is null for valid rows.

    Valid rows are stored with the ``accepted`` columns, and rejected rows with the ``evidence``
    columns and their reason. Both are stored in a single partitioned write, so nothing is parsed or
    decoded twice and the two tables stay consistent.
    """

    rows: DataFrame
    accepted: Sequence[str]
    evidence: Sequence[str]

    def reject(self, condition: Column, reason: str) -> "Screened":
        """Also quarantine the rows that meet a condition; an earlier reason takes precedence."""
        reason_expr = coalesce("reason", when(condition, reason))
        return replace(self, rows=self.rows.withColumn("reason", reason_expr))

    def accepted_rows(self) -> DataFrame:
        """Return the valid rows with only the ``accepted`` columns."""
        return self.rows.where("reason IS NULL").select(*map(quote, self.accepted))

    def schemas(self, name: str) -> dict[str, StructType]:
        """Return the schemas of the accepted table ``name`` and the quarantine table."""
        schema = self.rows.schema
        return {
            name: StructType([schema[column] for column in self.accepted]),
            QUARANTINE: StructType(
                [schema[column] for column in (*self.evidence, "reason")]
            ),
        }

    def routed(self, name: str) -> DataFrame:
        """Tag each row with its target table and null out the columns that table does not use."""

        def mask_column_sql(column: str) -> str:
            accepted_sql = quote(column) if column in self.accepted else "NULL"
            rejected_sql = quote(column) if column in self.evidence else "NULL"
            return (
                f"if(reason IS NULL, {accepted_sql}, {rejected_sql}) AS {quote(column)}"
            )

        return self.rows.selectExpr(
            *map(mask_column_sql, dict.fromkeys([*self.accepted, *self.evidence])),
            "reason",
            f"if(reason IS NULL, {text(name)}, {text(QUARANTINE)}) AS {quote(TABLE)}",
        )
