"""Helpers for generating small synthetic documents and reading the corpus tables."""

import random

import duckdb
import pyarrow.parquet as pq

from tastemesh.sources.workspace import materialize
from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"


def words(seed, count, vocabulary=50_000):
    """Generate ``count`` random lowercase words from the given seed."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocabulary)) for _ in range(count))
    return [
        number.translate(str.maketrans("0123456789", "bakemirotu"))
        for number in numbers
    ]


def generate_text(seed, count, vocabulary=50_000):
    return " ".join(words(seed, count, vocabulary))


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def create_parquet_documents(spark, texts):
    """Return :func:`documents` backed by Parquet, as Spark skips some optimisations for in-memory rows."""
    return materialize(documents(spark, texts))


def write_tables(spark, data_dir, **tables):
    """Write each ``name=(rows, schema)`` table as Parquet and return the directory path."""
    for name, (rows, schema) in tables.items():
        create_df(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement).fetchall()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
