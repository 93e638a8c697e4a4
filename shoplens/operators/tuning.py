"""Choose the recommender's settings and kind of feedback by held-out quality."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import evaluation
from shoplens.operators import model as mf


@dataclasses.dataclass(frozen=True)
class Settings:
    """Settings of one fit."""

    factors: int = mf.DEFAULT_RANK
    l2: float = mf.DEFAULT_REG
    iterations: int = mf.DEFAULT_MAX_ITER
    implicit: bool = False

    def fit(self, ratings: DataFrame) -> mf.MFModel:
        """Fit the recommender with these settings."""
        return mf.fit(ratings, self.factors, self.l2, self.iterations, implicit=self.implicit)


# The default comes first.  Implicit feedback counts how often a user met a product instead of
# predicting the kind of the next event, which suits views better.
CANDIDATES = [Settings(), Settings(factors=8, l2=0.3, iterations=10), Settings(implicit=True, iterations=10),
              Settings(factors=16, l2=0.05, iterations=10, implicit=True)]
_RESULT = ("candidate int, implicit boolean, factors int, l2 double, iterations int, validation_rmse double, "
           "validation_recall double, popular_recall double, chosen boolean, test_recall double")


def tune(ratings: DataFrame, candidates: list[Settings] | None = None, k: int = 10) -> tuple[DataFrame, Settings]:
    """Compare ``candidates`` on held-out ratings: (one row per candidate, the chosen settings).

    A tenth of the user-product pairs is kept for the test and another for validation; all
    candidates are fitted on the rest.  The one with the highest validation recall at ``k``
    is chosen, the first of equal ones.  Only then is its recall on the test pairs measured,
    so these never influence the choice.  Ratings without an evaluated user give null recalls.
    """
    candidates = candidates or CANDIDATES
    part = evaluation.split_number()
    parts = ratings.withColumn("part", F.least(part, F.lit(2))).checkpoint()

    def held_out(number: int) -> DataFrame:
        """The training rows and one held-out part."""
        is_held: Column = F.col("part") == number
        return parts.where(is_held | (F.col("part") == 2)).select("user_id", "product_id", "rating", is_held.alias("is_holdout"))

    training = parts.where("part = 2").drop("part")
    validation = held_out(1)
    rows, models = [], []
    for number, settings in enumerate(candidates, 1):
        model = settings.fit(training)
        rmse = None if settings.implicit else evaluation.evaluate_rmse(validation, model).first().rmse
        found = evaluation.evaluate_ranking(validation, model, k).first()
        models.append(model)
        rows.append([number, settings.implicit, settings.factors, settings.l2, settings.iterations, rmse,
                     found.recall_at_k, found.popular_recall_at_k, False, None])
    best = max(range(len(rows)), key=lambda i: (-1.0 if rows[i][6] is None else rows[i][6], -i))
    rows[best][8:] = [True, evaluation.evaluate_ranking(held_out(0), models[best], k).first().recall_at_k]
    return ratings.sparkSession.createDataFrame([tuple(r) for r in rows], _RESULT), candidates[best]
