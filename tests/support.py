"""Helpers for building inputs and comparing results."""

import math

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh import settings
from tastemesh.sources.catalog import RATINGS_SCHEMA


def create_stress_session(spark):
    session = spark.newSession()
    session.conf.set(settings.MAX_JOIN_KEY_ROWS, "12")
    session.conf.set(settings.MAX_GROUP_ROWS, "40")
    session.conf.set(settings.MAX_DUPLICATE_SETS, "2")
    session.conf.set(settings.BLOCK_ROWS, "300")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.SHUFFLE_PARTITIONS, "3")
    return session


def create_df(spark, rows, schema=RATINGS_SCHEMA):
    """Create a DataFrame from tuples without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def ratings(spark, rows):
    """Ratings from ``(user, business, stars)`` in source order."""
    return create_df(spark, [(seq, *row) for seq, row in enumerate(rows)])


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def read_csv_lines(output_dir):
    """Return the lines of each CSV part file, ordered by file name."""
    return [part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))]
