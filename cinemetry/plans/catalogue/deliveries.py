"""Data quality checks for catalogue deliveries, which are archived as one row of raw text per CSV record.

Record 0 of each file is its header. Records are parsed without shuffling by file, so uneven file
sizes do not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    md5,
    posexplode,
    row_number,
    struct,
    when,
)

from cinemetry.functions.binding import evaluate_once
from cinemetry.functions.csv_text import is_valid_record, line_count, parse_csv_record
from cinemetry.functions.names import quoted_col
from cinemetry.functions.numbers import (
    INFERRED_TYPES,
    coerce_number,
    narrowest_type,
    parse_plain,
)
from cinemetry.session import get_shuffle_partitions
from cinemetry.sources.datasets import load
from cinemetry.sources.files import (
    infer_types,
    read_csv_as_strings,
    read_csv,
    cast_fields,
)
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from cinemetry.sources.scratch import new_scratch_path

ALL_FILES = "*"
STATUS_OK = "ok"


@dataclass(frozen=True)
class CsvMode:
    """Options for reading the catalogue's CSV files.

    ``line_mode`` treats each line as a record, which makes files splittable, but a quoted line break
    produces two malformed records. ``infer_types`` runs an extra pass to infer the types of numeric
    columns and any columns outside the declared schema.
    """

    line_mode: bool = False
    infer_types: bool = False

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read typed records from ``source``. Numeric columns inferred as strings are coerced to double."""
        if not self.infer_types:
            return read_csv(
                spark, source, CATALOGUE_FIELDS, multiline=not self.line_mode
            )

        def cast_column(name: str, inferred_type: str) -> Column:
            column = quoted_col(name)
            declared_type = CATALOGUE_FIELDS.get(name, inferred_type)
            if declared_type == "string":
                return column
            return (
                coerce_number(column)
                if inferred_type == "string"
                else column.cast(inferred_type)
            ).alias(name)

        raw_df = read_csv_as_strings(
            spark, source, list(CATALOGUE_FIELDS), multiline=not self.line_mode
        )
        return raw_df.select(
            [
                cast_column(name, inferred_type)
                for name, inferred_type in infer_types(raw_df).items()
            ]
        )


def export_deliveries(
    records: DataFrame, output_dir: str, records_per_file: int = 500_000
) -> None:
    """Write archived records, unchanged and in order, to a new ``output_dir`` as CSV files with headers.

    Deliveries are written to separate files, so an unterminated quote cannot corrupt another delivery's
    records. Large deliveries are split by record number, with one partition directory per part.
    """
    part_no = call_function("div", col("record_no"), lit(records_per_file))
    parts = records.where(_is_data_record()).withColumn(
        "part", concat_ws("-", md5("file_name"), part_no)
    )
    is_first = (
        row_number().over(Window.partitionBy("part").orderBy("record_no", "record_id"))
        == 1
    )
    text = concat_ws("\n", when(is_first, ",".join(CATALOGUE_FIELDS)), "record_text")
    lines = parts.repartition(
        get_shuffle_partitions(records.sparkSession), "part"
    ).select("part", text.alias("text"))
    lines.write.partitionBy("part").option("maxRecordsPerFile", 0).text(output_dir)


def export_deliveries_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Export the archived deliveries in ``data_dir`` as CSV files to a scratch directory and return its path."""
    scratch_dir = new_scratch_path(spark, "deliveries")
    export_deliveries(load(spark, data_dir, "movie_csv"), scratch_dir)
    return scratch_dir


def split_records(records: DataFrame) -> DataFrame:
    """Parse each data record into seven string fields. Empty or missing fields become null."""
    fields = parse_csv_record(col("record_text"), list(CATALOGUE_FIELDS))
    parsed = records.where(_is_data_record()).withColumn(
        "fields", evaluate_once(fields)
    )
    return parsed.select(
        *records.columns, *[f"fields.{name}" for name in CATALOGUE_FIELDS]
    )


def parse_typed_records(records: DataFrame) -> DataFrame:
    """Return ``record_id`` and the typed fields of each data record. Invalid values become null."""
    return split_records(records).select("record_id", *cast_fields(CATALOGUE_FIELDS))


def validate_records(records: DataFrame) -> DataFrame:
    """Return the data records with typed fields and a ``status`` of "ok" or the first validation error."""
    text = col("record_text")
    malformed_status = when(is_valid_record(text), "bad_field_count").otherwise(
        "bad_quoting"
    )
    status = when(~is_valid_record(text, len(CATALOGUE_FIELDS)), malformed_status)
    for name, data_type in CATALOGUE_FIELDS.items():
        if data_type != "string":
            status = status.when(
                col(name).isNotNull() & parse_plain(col(name), data_type).isNull(),
                f"bad_{name}",
            )
    return split_records(records).select(
        *records.columns,
        status.otherwise(STATUS_OK).alias("status"),
        *cast_fields(CATALOGUE_FIELDS),
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field, per file and across all files ("*")."""
    fields = when(
        _is_data_record(), parse_csv_record(col("record_text"), list(CATALOGUE_FIELDS))
    )
    columns = {name: col("fields")[name] for name in CATALOGUE_FIELDS}

    def build_stats(name: str, widest_type: Column, value_count: Column) -> Column:
        return struct(
            widest_type.alias("type"), coalesce(value_count, lit(0)).alias("values")
        ).alias(name)

    per_file = (
        records.select("file_name", evaluate_once(fields).alias("fields"))
        .groupBy("file_name")
        .agg(
            *[
                build_stats(name, F.max(narrowest_type(column)), count(column))
                for name, column in columns.items()
            ]
        )
    )
    overall = per_file.agg(
        *[
            build_stats(name, F.max(f"{name}.type"), F.sum(f"{name}.values"))
            for name in columns
        ]
    )
    return (
        per_file.unionByName(overall.withColumn("file_name", lit(ALL_FILES)))
        .select(
            "file_name", posexplode(array(*CATALOGUE_FIELDS)).alias("index", "field")
        )
        .select(
            "file_name",
            (col("index") + 1).alias("field_no"),
            get(lit(list(CATALOGUE_FIELDS)), "index").alias("column_name"),
            coalesce(get(lit(list(INFERRED_TYPES)), "field.type"), lit("string")).alias(
                "inferred_type"
            ),
            col("field.values").alias("value_count"),
        )
    )


def audit_line_breaks(records: DataFrame) -> DataFrame:
    """Count the data records, physical lines and multiline records in each file."""
    lines = when(_is_data_record(), line_count(col("record_text"))).otherwise(0)
    return (
        records.select("file_name", lines.alias("lines"))
        .groupBy("file_name")
        .agg(
            count_if(col("lines") > 0).alias("record_count"),
            F.sum("lines").alias("line_count"),
            count_if(col("lines") > 1).alias("split_records"),
        )
    )


def coerce_ratings(records: DataFrame) -> DataFrame:
    """Return records whose score parses as a positive number. Missing or non-numeric vote counts become 0."""
    vote_count = coerce_number(col("rating_count"))
    return (
        split_records(records)
        .select(
            "record_id",
            "title",
            evaluate_once(coerce_number(col("rating_score"))).alias("score"),
            vote_count.alias("votes"),
        )
        .where(col("score") > 0)
        .select(
            "record_id",
            "title",
            col("score").alias("rating_score"),
            coalesce("votes", lit(0.0)).alias("rating_count"),
            col("votes").isNull().alias("count_was_missing"),
        )
    )


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the delivered CSV files, using the same reader as the jobs."""
    return read_csv(
        spark, export_deliveries_to_scratch(spark, data_dir), CATALOGUE_FIELDS
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type to identify files that cause a numeric column to be read as a string."""
    return infer_field_types(load(spark, data_dir, "movie_csv", spread=True))


def csv_line_mode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many spurious rows each delivered file would produce if read as one record per line."""
    return audit_line_breaks(load(spark, data_dir, "movie_csv"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated delivery records, with scores and vote counts coerced from strings to numbers."""
    return coerce_ratings(load(spark, data_dir, "movie_csv", spread=True))


def _is_data_record() -> Column:
    return col("record_no") != 0
