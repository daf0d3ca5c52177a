"""Factor vectors for users that a saved model doesn't know.

With the movie factors fixed, a user's best vector solves a small linear system whose size is the
model's rank. Its coefficients are sums over the user's ratings, so they are added up in parts
before the shuffle, and a user with very many ratings costs no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators.skew import DEFAULT_MAX_ROWS_PER_TASK, join_spread


def fold_in_users(
    rows: DataFrame,
    movie_factors: DataFrame,
    reg_param: float = config.ALS_REG_PARAM,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """``id, features``: the vector of every user of ``rows`` (``user_id, movie_id, rating``).

    It minimizes the squared error over the user's ratings of factored movies, repeats counted,
    plus ``reg_param`` times their number times the vector's squared length, which is the objective
    that explicit ALS has for a user. Users without a rating of a factored movie are left out.
    """
    movies = movie_factors.select(
        F.col("id").alias(config.MOVIE), F.transform("features", lambda x: x.cast("double")).alias("v")
    )
    rated = join_spread(rows, movies, config.MOVIE, [config.USER], max_rows_per_task=max_rows_per_task)
    # The upper part of v times its transpose, row by row, then the ratings times v, then 1 for the count.
    products = F.flatten(
        F.transform("v", lambda a, i: F.transform(F.slice("v", i + 1, F.size("v")), lambda b: a * b))
    )
    terms = F.concat(products, F.transform("v", lambda a: a * F.col(config.RATING)), F.array(F.lit(1.0)))
    sums = rated.select(config.USER, array_to_vector(terms).alias("terms")).groupBy(config.USER).agg(
        Summarizer.sum(F.col("terms")).alias("sums")
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            total = np.stack(batch["sums"].to_numpy())
            # The sums hold rank * (rank + 1) / 2 products, rank right-hand sides and the count.
            rank = int((np.sqrt(9 + 8 * (total.shape[1] - 1)) - 3) / 2 + 0.5)
            upper = np.triu_indices(rank)
            left = np.zeros((len(batch), rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = total[:, : len(upper[0])]
            left[:, range(rank), range(rank)] += reg_param * total[:, -1:]
            found = np.linalg.solve(left, total[:, len(upper[0]) : -1, None])[:, :, 0]
            yield pd.DataFrame({"id": batch[config.USER].to_numpy(), "features": list(found)})

    return sums.select(config.USER, vector_to_array("sums").alias("sums")).mapInPandas(solve, "id long, features array<double>")
