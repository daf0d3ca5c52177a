"""Helpers for operators that compute columns from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def add_columns(
    df: DataFrame,
    source: str,
    fields: list[StructField],
    start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """Add ``fields`` computed from column ``source``; input columns of the same names are replaced.

    ``start`` runs once per task and returns the function that turns one batch of ``source``
    into one array per field.
    """
    new = {f.name for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name not in new]
    schema = StructType([df.schema.fields[i] for i in kept] + fields)
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            arrays = [batch.column(i) for i in kept] + compute(batch.column(at))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


class WordTable(dict):
    """Remembers ``value(word)`` for the words seen so far, within a bound on their number."""

    def __init__(self, value: Callable[[str], int], limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.value, self.limit, self.longest = value, limit, longest

    def __missing__(self, word: str):
        found = self.value(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found

    def array(self, words: list[str], dtype) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))
