"""Read, parse and write raw rating and pair files.

The format is comma-separated and positional, without quoting. Extra fields are ignored, and every
line equal to a file's first line is treated as a header. Parsing never fails: each line gets a
status, and jobs reject those that are not ``ok``.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tastemesh.functions.ratings import parse_stars
from tastemesh.sources.catalog import LINES_SCHEMA
from tastemesh.sources.csv_output import unescape_id
from tastemesh.sources.workspace import materialize

RATING_FILE_SCHEMA = (
    StructType()
    .add("user_id", "string")
    .add("business_id", "string")
    .add("stars", "double")
)
VISIT_FILE_SCHEMA = StructType().add("user_id", "string").add("business_id", "string")
PAIR_FILE_SCHEMA = (
    StructType().add("business_id_1", "string").add("business_id_2", "string")
)

OK = "ok"
HEADER = "header"

# Spark zero-pads part file numbers to five digits.
_MAX_SORTABLE_PART_FILES = 100_000


def parse_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse a text file, a directory of text files, or a ``.parquet`` table of lines.

    See :func:`parse_lines` for the output. Text input is read and parsed once, and its raw ``line``
    is retained only where the status is not ``ok``.
    """
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        return parse_lines(spark.read.schema(LINES_SCHEMA).parquet(path), schema)
    text_df = spark.read.text(path)
    parsed_df = _parse(
        with_positions(with_split_metadata(text_df)),
        schema,
        F.lit(_read_first_line(text_df)),
    )
    parsed_df = parsed_df.withColumn(
        "line", F.when(F.col("status") != OK, F.col("line"))
    )
    return assign_line_numbers(materialize(parsed_df)).drop("file")


def _read_first_line(text_df: DataFrame) -> str | None:
    for file in sorted(text_df.inputFiles()):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
        if first_row := text_df.sparkSession.read.text(escaped_path).first():
            return first_row.value
    return None


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``file, split_start, line`` from a Spark text source."""
    return text_df.selectExpr(
        "_metadata.file_path as file",
        "_metadata.file_block_start as split_start",
        "value as line",
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that is consecutive within each input split."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def assign_line_numbers(lines: DataFrame, per_file: bool = False) -> DataFrame:
    """Convert materialized positions to a 1-based ``line_no``, globally or per file."""
    split_key = ["file", "split_start"]
    split_stats = lines.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    # This window has one row per split, not per line.
    cumulative_window = (Window.partitionBy("file") if per_file else Window).orderBy(
        *split_key
    )
    offset = (F.sum("size").over(cumulative_window) - F.col("last")).alias("shift")
    # Materialize the offsets so Spark knows their size and broadcasts them if they fit.
    joined_df = lines.join(
        materialize(split_stats.select(*split_key, offset)), split_key
    )
    other_columns = lines.drop("split_start", "position").columns
    return joined_df.select(
        (F.col("position") + F.col("shift")).alias("line_no"), *other_columns
    )


def parse_lines(lines: DataFrame, schema: StructType, header: bool = True) -> DataFrame:
    """Add ``status`` and the schema's fields, which are null unless the status is ``ok``.

    The other statuses, in order of precedence, are ``header``, ``too_few_fields``, ``empty_id``
    and ``bad_<field>`` for an unparseable number. A stream has no first line, so it must be parsed
    with ``header=False``.
    """
    first_row = lines.orderBy("line_no").first() if header else None
    return _parse(lines, schema, F.lit(first_row.line if first_row else None))


def _parse(lines: DataFrame, schema: StructType, header: Column) -> DataFrame:
    is_header = F.col("line") == header
    status = F.when(is_header, HEADER).when(
        F.size("fields") < len(schema), "too_few_fields"
    )
    field_exprs = {}
    for index, field in enumerate(schema):
        raw_value = F.get("fields", index)
        if field.dataType == DoubleType():
            field_exprs[field.name] = parse_stars(raw_value)
            status = status.when(F.col(field.name).isNull(), f"bad_{field.name}")
        else:
            field_exprs[field.name] = raw_value
            status = status.when(F.col(field.name) == "", "empty_id")
    return (
        lines.withColumn("fields", F.split("line", ",", len(schema) + 1))
        .withColumns(field_exprs)
        .withColumn("status", status.otherwise(OK))
        .select(
            *lines.columns,
            "status",
            *(
                F.when(F.col("status") == OK, F.col(name)).alias(name)
                for name in field_exprs
            ),
        )
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_no`` and the typed fields for lines with status ``ok``."""
    return parsed_df.where(F.col("status") == OK).drop("line", "status")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_no, line, status`` for lines whose status is not ``ok``."""
    field_names = parsed_df.columns[parsed_df.columns.index("status") + 1 :]
    return parsed_df.where(F.col("status") != OK).drop(*field_names)


def write_lines(lines: DataFrame, output_dir: str, max_files: int) -> None:
    """Write a ``line_no, line`` table to a new directory of up to ``max_files`` text files.

    Reading the files in name order yields the unchanged lines in their original order.
    """
    partitioned_df = lines.repartitionByRange(
        min(max_files, _MAX_SORTABLE_PART_FILES), "line_no"
    )
    partitioned_df.sortWithinPartitions("line_no").select("line").write.text(output_dir)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``seq, user_id, business_id, stars`` of a rating file; ``seq`` is the line number."""
    parsed_df = parse_file(spark, path, RATING_FILE_SCHEMA)
    return get_accepted_lines(parsed_df).withColumnRenamed("line_no", "seq")


def read_pairs(spark: SparkSession, path: str, escaped: bool = False) -> DataFrame:
    """Read a pair file as ``line_no, business_id_1, business_id_2``.

    IDs are unescaped if ``escaped`` is true, and read verbatim otherwise.
    """
    pairs = get_accepted_lines(parse_file(spark, path, PAIR_FILE_SCHEMA))
    return pairs.withColumns(
        {name: unescape_id(name) for name in PAIR_FILE_SCHEMA.names if escaped}
    )
