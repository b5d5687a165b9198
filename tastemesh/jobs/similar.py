"""Read a raw ratings file and write a sorted list of business pairs with similar rater sets."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.sketches import Banding
from tastemesh.jobs.ingest import load_file
from tastemesh.operators.similarity.lsh import DEFAULT_BANDING, similar_items
from tastemesh.sources.csv_output import write_similar_pairs
from tastemesh.sources.lines import VISIT_FILE_SCHEMA
from tastemesh.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SimilarityRun:
    pairs: DataFrame
    pairs_written: int


def run_similarity_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    threshold: float = 0.5,
    banding: Banding = DEFAULT_BANDING,
) -> SimilarityRun:
    """Write similar pairs as CSV to ``pairs`` and parsed lines to ``input``, under ``output_dir``.

    Stars are ignored, so a line needs only its two ids. Ids are written ``escaped``, so one that
    contains a line break (possible when the input is a table of lines) still gets its output row.
    """
    visits, _ = load_file(spark, input_path, VISIT_FILE_SCHEMA, f"{output_dir}/input")
    pairs = materialize(similar_items(visits, threshold, banding))
    pairs_written = write_similar_pairs(
        pairs, f"{output_dir}/pairs", "overwrite", escaped=True
    )
    log.info("wrote %d similar pairs to %s", pairs_written, output_dir)
    return SimilarityRun(pairs, pairs_written)
