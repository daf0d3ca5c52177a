"""Column names and the default parameters shared by the operators."""

from __future__ import annotations

USER = "user_id"
MOVIE = "movie_id"
RATING = "rating"
TS = "ts"
SPLIT = "split"

RATING_COLUMNS = (USER, MOVIE, RATING, TS)

# Temporal split: cumulative per-user cut points and the minimum history to split at all.
TRAIN_FRAC = 0.70
VAL_FRAC = 0.85
MIN_RATINGS_TO_SPLIT = 5

# Evaluation.
RELEVANCE_THRESHOLD = 4.0
EVAL_K = 10
EXPORT_N = 20
MIN_ITEM_SUPPORT = 20

# ALS defaults and the tuning grid (rank is the outer loop, regParam the inner).
ALS_RANK = 10
ALS_REG_PARAM = 0.1
ALS_MAX_ITER = 10
# A fit keeps the shuffle files of all iterations since its last checkpoint.
ALS_CHECKPOINT_INTERVAL = 2
ALS_SEED = 42
GRID_RANKS = (10, 50, 100)
GRID_REG_PARAMS = (0.01, 0.1, 0.2, 0.3, 0.5)

# Serving.
HISTORY_ROWS = 20
LOOKUP_DEFAULT_K = 10
LOOKUP_MAX_K_RECOMMENDATIONS = 20
LOOKUP_MAX_K_OTHER = 50
GENRE_PROFILE_TOP = 5
GENRE_PROFILE_RECS = 12
NO_GENRES = "(no genres listed)"
MISSING_TITLE = "?"
MISSING_GENRES = ""

# Ingest: target Parquet file size and the assumed Parquet/CSV size ratio.
TARGET_FILE_BYTES = 128 * 1024 * 1024
PARQUET_CSV_RATIO = 0.30
RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

# Validation span for rating timestamps, epoch seconds: [1995-01-01, 2027-01-01) UTC.
TS_SPAN_START = 788918400
TS_SPAN_END = 1798761600

# Metric rounding.
METRIC_DECIMALS = 5
SCORE_DECIMALS = 4
