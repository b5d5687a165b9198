"""Compare prediction methods with k-fold cross-validation, without a separate validation file."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR, is_valid_rating, squared_error
from tastemesh.operators.ensemble import neighbourhood_predictions
from tastemesh.operators.factors.model import AlsSettings
from tastemesh.operators.factors.training import DEFAULT_ALS, predict_als
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.passes import run_actions_by_table_size
from tastemesh.operators.prepare import latest_ratings
from tastemesh.operators.ranking import running_totals
from tastemesh.operators.reports import report
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import materialize_and_clean_up, materialize

_RMSE_COLUMNS = {
    "als_rmse": "als",
    "user_rmse": "user_based",
    "item_rmse": "item_based",
}


def assign_folds(train: DataFrame, folds: int) -> DataFrame:
    """Assign each pair's latest valid rating to a ``fold``, round-robin in ``seq`` order."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered = running_totals(
        materialize(latest_ratings(train)), [], ["seq"], number=F.lit(1)
    )
    return numbered.selectExpr(
        "seq", *PAIR, "stars", f"int((number - 1) % {folds}) as fold"
    )


def held_out_predictions(
    train: DataFrame, folds: int = 3, als: AlsSettings = DEFAULT_ALS
) -> DataFrame:
    """Return each pair's rating with its ``fold``, ``is_cold`` and out-of-fold predictions.

    The prediction columns are ``als, user_based, item_based``. Each fold is predicted using only
    the other folds' pairs, so earlier ratings of a held-out pair cannot leak into training. Large
    folds run sequentially, and each cleans up its scratch tables when it finishes.
    """
    with_folds = materialize_and_clean_up(lambda: assign_folds(train, folds))
    valid_ratings = train.where(is_valid_rating()).select("seq", *PAIR, "stars")
    rating_history = materialize(
        skew_join(valid_ratings, with_folds.select(*PAIR, "fold"), PAIR)
    )

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        held_out = with_folds.where(is_held_out)
        als_preds, neighbour_preds = run_actions_by_table_size(
            with_folds,
            lambda: predict_als(
                rating_history.where(~is_held_out), held_out, settings=als
            ),
            lambda: neighbourhood_predictions(
                Requests.of(with_folds.where(~is_held_out), held_out)
            ),
        )
        preds = neighbour_preds.join(
            als_preds.selectExpr(*PAIR, "prediction as als"), PAIR
        )
        return held_out.join(preds, PAIR).select(
            *PAIR, "stars", "fold", "is_cold", *_RMSE_COLUMNS.values()
        )

    actions = (
        partial(materialize_and_clean_up, partial(predict_fold, fold))
        for fold in range(folds)
    )
    return reduce(DataFrame.union, run_actions_by_table_size(with_folds, *actions))


def cross_validate(
    train: DataFrame, folds: int = 3, als: AlsSettings = DEFAULT_ALS
) -> DataFrame:
    """Return ``fold, warm_only, row_count`` and each method's RMSE (null if there are no rows)."""
    report_rows = []
    for fold in range(folds):
        for warm_only in (False, True):
            is_scored = F.expr(f"fold = {fold} and not ({warm_only} and is_cold)")
            rmse_exprs = {
                name: F.sqrt(F.avg(F.when(is_scored, squared_error(F.col(method)))))
                for name, method in _RMSE_COLUMNS.items()
            }
            labels = {"fold": fold, "warm_only": warm_only}
            report_rows.append(
                labels | {"row_count": F.count_if(is_scored)} | rmse_exprs
            )
    return report(held_out_predictions(train, folds, als), report_rows)
