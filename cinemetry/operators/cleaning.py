"""Drop rows with missing required values and fill other missing values with defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from cinemetry.functions.names import quoted_col
from cinemetry.operators.profiling import is_missing


@dataclass(frozen=True)
class CleaningRules:
    """Rules for handling missing values: null, NaN and, if ``blank_is_absent`` is set, blank strings."""

    required: Sequence[str]
    defaults: Mapping[str, object]
    blank_is_absent: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing required value, then fill missing values with their defaults."""
        return df.where(self._keeps(df)).select(
            [self._filled(field) for field in df.schema]
        )

    def change_counts(self, df: DataFrame) -> list[Column]:
        """Return aggregates over the uncleaned ``df`` that count the rows ``apply`` drops and the values it fills."""
        is_valid = self._keeps(df)
        return [
            count("*").alias("rows_before"),
            count_if(is_valid).alias("rows_after"),
            count_if(~is_valid).alias("rows_removed"),
            *[
                count_if(is_valid & self._is_absent(df.schema[name])).alias(
                    f"{name}_filled"
                )
                for name in self.defaults
            ],
        ]

    def _keeps(self, df: DataFrame) -> Column:
        return reduce(
            and_,
            [~self._is_absent(df.schema[name]) for name in self.required],
            lit(True),
        )

    def _filled(self, field: StructField) -> Column:
        if field.name not in self.defaults:
            return quoted_col(field.name)
        default = lit(self.defaults[field.name]).cast(field.dataType)
        return (
            when(self._is_absent(field), default)
            .otherwise(quoted_col(field.name))
            .alias(field.name)
        )

    def _is_absent(self, field: StructField) -> Column:
        value = quoted_col(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            return value.isNull() | isnan(value)
        if self.blank_is_absent and isinstance(field.dataType, StringType):
            return is_missing(field)
        return value.isNull()
