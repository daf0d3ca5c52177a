"""Scoring with factor tables: prediction, restriction, normalisation and top-k lists.

A factor model is two DataFrames ``(id bigint, features array<float>)``, one for users and
one for movies. Scoring never depends on how they were made, so a saved model, a freshly
fitted ALS model and hand-made tables are scored the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith import config
from recsmith.functions.vectors import dot, l2_norm, unit_vector
from recsmith.operators.topk import top_k_by_dot, top_k_in_groups
from recsmith.session import checkpoint_root


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables of one model."""

    user_factors: DataFrame
    movie_factors: DataFrame

    def tagged(self) -> DataFrame:
        """Both sides in one table: ``side ('user' | 'movie'), id, features``."""
        return self.user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.movie_factors.select(F.lit("movie").alias("side"), "id", "features")
        )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the session's checkpoint folder and continue from the files.

    Used for small derived tables that are read more than once (factor subsets, candidate
    pools): it cuts lineage, survives executor loss and avoids recomputing upstream joins.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def als_predict(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Dot-product predictions for rows whose user and movie both have factors."""
    uf = model.user_factors.select(F.col("id").alias(config.USER), F.col("features").alias("_uf"))
    mf = model.movie_factors.select(F.col("id").alias(config.MOVIE), F.col("features").alias("_mf"))
    joined = rows.join(uf, config.USER, "inner").join(mf, config.MOVIE, "inner")
    return joined.select(
        config.USER, config.MOVIE, config.RATING, dot(F.col("_uf"), F.col("_mf")).alias("prediction")
    )


def restrict_factors(movie_factors: DataFrame, eligible: DataFrame) -> DataFrame:
    """Movie factor rows whose id is an eligible movie, unchanged."""
    return movie_factors.join(
        eligible.select(F.col(config.MOVIE).alias("id")), "id", "left_semi"
    )


def normalize_factors(factors: DataFrame) -> DataFrame:
    """``id, norm, unit``: the Euclidean length and the unit vector; zero vectors stay zero."""
    with_norm = factors.select("id", "features", l2_norm(F.col("features")).alias("norm"))
    return with_norm.select("id", "norm", unit_vector(F.col("features"), F.col("norm")).alias("unit"))


def recommend(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    n: int,
    *,
    n_users: int | None = None,
    n_movies: int | None = None,
) -> DataFrame:
    """The n best movies per user by dot product, ties to the lower movie id.

    Output ``user_id, rank, movie_id, score``; each user has ``min(n, movies)`` rows.
    """
    return top_k_by_dot(
        user_factors,
        movie_factors,
        n,
        query_out=config.USER,
        candidate_out=config.MOVIE,
        n_queries=n_users,
        n_candidates=n_movies,
    ).select(config.USER, config.MOVIE, "rank", "score")


def recommend_for_users(users: DataFrame, model: FactorModel, n: int, candidates: DataFrame | None = None) -> DataFrame:
    """Top-n for the given users only (unknown users drop out, repeats collapse)."""
    subset = model.user_factors.join(users.select(F.col(config.USER).alias("id")), "id", "left_semi")
    pool = model.movie_factors if candidates is None else candidates
    return recommend(materialize(subset), materialize(pool), n)


def recommend_blended(
    users: DataFrame, model: FactorModel, support: DataFrame, weights: Sequence[float], n: int
) -> DataFrame:
    """Top-n lists by factor score plus each weight times the logarithm of a movie's support.

    ``support`` holds ``movie_id, n_ratings`` of the movies to rank. Output ``model, user_id, movie_id, rank,
    score`` with the weight as ``model``. The weight is one more element of a user's vector and the logarithm
    one more of a movie's, so all weights are ranked in one pass over the movies.
    """
    numbered = F.posexplode(F.array(*[F.lit(float(weight)) for weight in weights])).alias("_at", "_weight")
    queries = (
        model.user_factors.join(users.select(F.col(config.USER).alias("id")), "id", "left_semi")
        .select("id", "features", numbered)
        # ALS ids have 32 bits, so user and weight fit into one 64-bit id.
        .select((F.col("id") * F.lit(len(weights)) + F.col("_at")).alias("id"), _extended("_weight"))
    )
    movies = model.movie_factors.join(support.select(F.col(config.MOVIE).alias("id"), "n_ratings"), "id").select(
        "id", _extended(F.log("n_ratings"))
    )
    found = recommend(materialize(queries), materialize(movies), n)
    names = F.array(*[F.lit(str(float(weight))) for weight in weights])
    at = F.pmod(F.col(config.USER), F.lit(len(weights)))
    return found.select(
        F.get(names, at.cast("int")).alias("model"),
        F.floor((F.col(config.USER) - at) / F.lit(len(weights))).alias(config.USER),
        config.MOVIE,
        "rank",
        "score",
    )


def _extended(value: Column | str) -> Column:
    """The factor vector in double with one more element."""
    last = F.col(value) if isinstance(value, str) else value
    return F.concat(F.col("features").cast("array<double>"), F.array(last.cast("double"))).alias("features")


def similar_movies(pool_factors: DataFrame, k: int, queries: DataFrame | None = None) -> DataFrame:
    """The k most similar other pool movies by cosine: ``movie_id, rank, similar_id, similarity``.

    ``similarity`` is the unrounded cosine of the unit vectors; a zero vector has cosine 0
    with every movie. ``queries`` restricts which pool movies get a list.
    """
    units = materialize(normalize_factors(pool_factors).select("id", F.col("unit").alias("features")))
    query_units = units if queries is None else materialize(
        units.join(queries.select(F.col(config.MOVIE).alias("id")), "id", "left_semi")
    )
    return top_k_by_dot(
        query_units,
        units,
        k,
        query_out=config.MOVIE,
        candidate_out="similar_id",
        exclude_self=True,
    ).select(config.MOVIE, "rank", "similar_id", F.col("score").alias("similarity"))


def cold_start_audit(test_rows: DataFrame, train_rows: DataFrame, model: FactorModel) -> DataFrame:
    """Test rows the model cannot score, and RMSE with the train mean filled in for them."""
    uf = model.user_factors.select(F.col("id").alias(config.USER), F.col("features").alias("_uf"))
    mf = model.movie_factors.select(F.col("id").alias(config.MOVIE), F.col("features").alias("_mf"))
    joined = test_rows.join(uf, config.USER, "left").join(mf, config.MOVIE, "left")
    mean = train_rows.agg(F.avg(config.RATING)).scalar()
    scored = F.col("_uf").isNotNull() & F.col("_mf").isNotNull()
    pred = dot(F.col("_uf"), F.col("_mf"))
    err_scored = F.when(scored, pred - F.col(config.RATING))
    err_filled = F.when(scored, pred).otherwise(mean) - F.col(config.RATING)
    return joined.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("_uf").isNull()).cast("long").alias("n_cold_user"),
        F.count_if(F.col("_mf").isNull()).cast("long").alias("n_cold_movie"),
        F.count_if(scored).cast("long").alias("n_scored"),
        F.round(F.sqrt(F.avg(err_scored * err_scored)), config.METRIC_DECIMALS).alias("rmse_scored"),
        F.round(F.sqrt(F.avg(err_filled * err_filled)), config.METRIC_DECIMALS).alias("rmse_filled"),
    )


# Share of the clusters that a movie is compared with, unless the caller gives a number.
PROBE_SHARE = 0.5


def _probed(units: DataFrame, centroid_units: DataFrame, probe: int, n_clusters: int) -> DataFrame:
    """Queries with the ``probe`` nearest clusters (by cosine to the centroid) plus the zero group."""
    probes = top_k_by_dot(
        units, centroid_units, probe, query_out="id", candidate_out="cluster", n_candidates=n_clusters
    ).groupBy("id").agg(F.collect_list("cluster").alias("groups"))
    return units.join(probes, "id", "left").select(
        "id", "features",
        F.concat(F.coalesce(F.col("groups"), F.array().cast("array<bigint>")), F.array(F.lit(-1).cast("long"))).alias("groups"),
    )


def approx_similar_movies(
    pool_factors: DataFrame,
    k: int,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    seed: int = config.ALS_SEED,
) -> DataFrame:
    """Approximate cosine neighbours through an inverted file of k-means clusters.

    Unit vectors are clustered with MLlib k-means under cosine distance (about ``sqrt(n)``
    clusters). Every movie is compared only with the members of its ``n_probe`` nearest
    clusters, plus the zero vectors, which are kept in a group of their own.

    Without ``n_probe``, ``PROBE_SHARE`` of the clusters are probed; fewer are faster and find less.
    A movie whose probed clusters hold too few other movies falls back to the exact blocked
    top-k, so every movie gets ``min(k, n - 1)`` neighbours. Output as :func:`similar_movies`.
    """
    import math

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = pool_factors.sparkSession
    units = materialize(normalize_factors(pool_factors).select("id", "norm", F.col("unit").alias("features")))
    n = units.count()
    if n <= 1:
        return similar_movies(pool_factors, k)
    nonzero = units.where(F.col("norm") > 0.0)
    clusters = n_clusters or max(1, int(round(math.sqrt(n))))
    model = KMeans(k=clusters, seed=seed, distanceMeasure="cosine", maxIter=20, featuresCol="_vec").fit(
        nonzero.select(array_to_vector("features").alias("_vec"))
    )
    clusters = len(model.clusterCenters())
    members = materialize(
        model.transform(nonzero.withColumn("_vec", array_to_vector("features"))).select(
            "id", "features", F.col("prediction").cast("long").alias("group")
        ).unionByName(
            units.where(F.col("norm") == 0.0).select("id", "features", F.lit(-1).cast("long").alias("group"))
        )
    )
    centroid_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "id long, features array<double>"
    )
    centroid_units = normalize_factors(centroid_rows).select("id", F.col("unit").alias("features"))
    vectors = units.select("id", "features")

    def search(queries: DataFrame, probe: int) -> DataFrame:
        # The probe lists come from their own top-k job and feed both the group sizing and
        # the tiles, so they are stored once.
        return top_k_in_groups(
            materialize(_probed(queries, centroid_units, probe, clusters)), members, k,
            query_out=config.MOVIE, candidate_out="similar_id", exclude_self=True,
        )

    probe = min(clusters, n_probe or math.ceil(PROBE_SHARE * clusters))
    approx = materialize(search(vectors, probe))
    need = min(k, n - 1)
    complete = approx.groupBy(config.MOVIE).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= F.lit(need))
    short = units.join(complete.select(F.col(config.MOVIE).alias("id")), "id", "left_anti")
    exact = top_k_by_dot(
        materialize(short.select("id", "features")), vectors, k,
        query_out=config.MOVIE, candidate_out="similar_id", exclude_self=True, n_candidates=n,
    )
    kept = approx.join(complete.select(config.MOVIE), config.MOVIE, "left_semi")
    return kept.unionByName(exact).select(
        config.MOVIE, "rank", "similar_id", F.col("score").alias("similarity")
    )
