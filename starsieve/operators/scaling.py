"""Feature standardisation using statistics from the training set only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from starsieve.functions.numeric import round_half_even
from starsieve.functions.sql import number, quote, text
from starsieve.operators.distributions import column_box_stats
from starsieve.operators.profile import SAMPLE_STD_SQL
from starsieve.operators.series import (
    as_doubles,
    join_by_column,
    aggregate_per_column,
    require_columns,
)
from starsieve.sources.tables import create_small_table


class FeatureScale(NamedTuple):
    """Scaling parameters for one feature. Mean and scale are None if it had no training values."""

    feature: str
    n: int
    mean: float | None
    scale: float | None


def _scaled_name(feature: str) -> str:
    return f"{feature}_scaled"


@dataclass(frozen=True)
class Scaler:
    """Subtracts the mean and divides by the population standard deviation (1 for constant features).

    MLlib's scaler uses the sample standard deviation and cannot pass missing values through.
    """

    parameters: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the scaling parameters of all features in one scan of the training set."""
        statistics = aggregate_per_column(
            as_doubles(train, features),
            features,
            n="count({x})",
            mean="if(min({x}) = max({x}), min({x}), avg({x}))",
            scale="if(min({x}) = max({x}) OR stddev_pop({x}) = 0, 1D, stddev_pop({x}))",
        )
        return cls.from_table(statistics.withColumnRenamed("column_name", "feature"))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler from the output of `to_table`, which has one row per feature."""
        return cls(tuple(FeatureScale(**row.asDict()) for row in table.collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a DataFrame that can be saved."""
        schema = "feature string, n bigint, mean double, scale double"
        return create_small_table(spark, self.parameters, schema)

    @property
    def features(self) -> list[str]:
        """The columns that `transform` reads."""
        return [parameter.feature for parameter in self.parameters]

    @property
    def scaled_features(self) -> list[str]:
        """The columns that `transform` adds."""
        return [_scaled_name(feature) for feature in self.features]

    def transform(self, frame: DataFrame) -> DataFrame:
        """Add ``<feature>_scaled`` for each feature. Null and NaN inputs produce null."""
        require_columns(frame, self.features)
        scaled_exprs = (
            f"(nanvl(double({quote(feature)}), NULL) - {number(mean)}) / {number(scale)}"
            f" AS {quote(_scaled_name(feature))}"
            for feature, _, mean, scale in self.parameters
        )
        return frame.selectExpr("*", *scaled_exprs)


def scaling_report(train: DataFrame, scaler: Scaler, decimals: int = 4) -> DataFrame:
    """Compute each feature's mean and sample stddev before and after scaling, in one scan."""
    stack_args = ", ".join(
        f"{text(feature)}, {quote(feature)}, {quote(_scaled_name(feature))}"
        for feature in scaler.features
    )
    return (
        scaler.transform(as_doubles(train, scaler.features))
        .selectExpr(
            f"stack({len(scaler.features)}, {stack_args}) AS (feature, before, after)"
        )
        .union(
            scaler.to_table(train.sparkSession).selectExpr("feature", "NULL", "NULL")
        )
        .groupBy("feature")
        .agg(
            expr("count(before) AS n"),
            expr("avg(before) AS mean_before"),
            expr(f"{SAMPLE_STD_SQL.format(x='before')} AS std_before"),
            expr("avg(after) AS mean_after"),
            expr(f"{SAMPLE_STD_SQL.format(x='after')} AS std_after"),
        )
        .withColumn("mean_after", round_half_even("mean_after", decimals))
        .withColumn("std_after", round_half_even("std_after", decimals))
    )


def box_stats_before_and_after(train: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each feature's box plot statistics per ``stage``, ``raw`` and ``scaled``.

    Scaling preserves order, so the scaled statistics can be derived from the raw ones. This saves
    three scans and prevents rounding errors from moving a value across an outlier fence.
    """
    stat_names = ("q1", "median", "q3", "whisker_low", "whisker_high")
    scales = scaler.to_table(train.sparkSession).withColumnRenamed(
        "feature", "column_name"
    )
    return (
        join_by_column(column_box_stats(train, scaler.features), scales.drop("n"))
        .withColumn("stage", explode(lit(["raw", "scaled"])))
        .selectExpr(
            "column_name",
            "stage",
            "n",
            *(
                f"if(stage = 'raw', {stat}, ({stat} - mean) / scale) AS {stat}"
                for stat in stat_names
            ),
            "n_outliers",
        )
    )
