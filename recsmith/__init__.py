"""recsmith: a recommendation analytics engine on Spark DataFrames.

The library takes a ratings table ``(user_id, movie_id, rating, ts)`` and a movie catalog
``(movie_id, title, genres)`` from raw CSV lines to a temporal split, ALS factor models,
baselines, rating and ranking metrics, top-k recommendations, item similarity, batch
lookups over a serving request log, and popularity-bias and cold-start diagnostics.

Every operator is a plain function that takes and returns DataFrames; nothing data-sized
is collected to the driver.
"""

__version__ = "0.1.0"
