"""Set similarity and rating prediction over large user-business tables, on Spark."""

import sys

from pyspark import cloudpickle

from tastemesh.functions.sketches import Banding
from tastemesh.jobs.publish import ModelRegistry, run_retraining_job
from tastemesh.jobs.relist import run_relisting_job
from tastemesh.jobs.similar import run_similarity_job
from tastemesh.operators.cross_validation import cross_validate
from tastemesh.operators.evaluation import (
    pair_errors,
    precision_recall,
    prediction_errors,
    rmse,
)
from tastemesh.operators.factors.recommend import recommend_als
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.neighbourhood.choice import Neighbourhood
from tastemesh.operators.neighbourhood.item_based import predict_item_based
from tastemesh.operators.similarity.exact import exact_similar_items
from tastemesh.operators.similarity.lsh import similar_items
from tastemesh.sources.lines import read_pairs, read_ratings
from tastemesh.sources.workspace import scratch_scope
from tastemesh.streaming.ratings import follow_landing_folder

__all__ = [
    "Banding",
    "ModelRegistry",
    "Neighbourhood",
    "RatingMatrix",
    "cross_validate",
    "exact_similar_items",
    "follow_landing_folder",
    "pair_errors",
    "precision_recall",
    "predict_item_based",
    "prediction_errors",
    "read_pairs",
    "read_ratings",
    "recommend_als",
    "rmse",
    "run_relisting_job",
    "run_retraining_job",
    "run_similarity_job",
    "scratch_scope",
    "similar_items",
]

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
