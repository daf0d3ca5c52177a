"""Language identification by compression.

Each language has a dictionary of raw sample text. A text is compressed once with each of
them; the dictionary that leaves the fewest bytes names the language.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from recsmith.llm.batches import add_columns

UNDETERMINED = "und"
# Bounds of the training sample: documents for each language and characters taken from each, at
# a place in the text that a hash picks.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 2_000
# Texts are compressed in pieces, so that all of a long text is held against the dictionary
# rather than against its own beginning.
PIECE_BYTES = 1_024
LEVEL = 3
# Smallest gain over the second-best language, as a share of its size, for a clear decision.
LEAST_MARGIN = 0.02

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words separated by single spaces, without digits and punctuation."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary text by language, from a bounded sample of ``labelled`` (``doc_id, text, lang``).

    Takes excerpts of ``SAMPLE_CHARS`` characters from ``SAMPLE_DOCUMENTS`` documents of each
    language, chosen by a hash of ``doc_id``. Rows with a null text or language are ignored.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "excerpt")
    sample = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("excerpt"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
    )
    excerpts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "place").collect():
        excerpts.setdefault(row.lang, []).append(letters_only(row.excerpt))
    return {lang: " ".join(texts).encode() for lang, texts in excerpts.items() if any(texts)}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    ``lang_pred`` is the language that compresses the text best (the first by name on a tie), or
    ``und`` for a text that is null or has no letter, and for every text when there are no
    dictionaries. ``score`` is the share of the best language when sizes are turned into
    likelihoods, 0 for ``und``. ``accepted`` is false where the margin over the second-best
    language is too narrow to rely on. Input columns of these names are replaced.
    """
    langs = sorted(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast([dictionaries[lang] for lang in langs])

    def start():
        compressors = []
        for raw in shared.value:
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )

        def classify(value: str | None) -> tuple[str, float, bool]:
            words = letters_only(value or "")
            # Signs such as ½ count as parts of words, but they tell nothing on their own.
            if not langs or not any(map(str.isalpha, words)):
                return UNDETERMINED, 0.0, False
            letters = words.encode()
            pieces = [letters[i : i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
            sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors], float)
            best = int(np.argmin(sizes))
            likelihood = np.exp2((sizes[best] - sizes) / len(pieces))
            second = np.delete(sizes, best).min(initial=np.inf)
            return langs[best], float(1 / likelihood.sum()), bool(sizes[best] <= (1 - LEAST_MARGIN) * second)

        def identify(texts: pa.Array) -> list[pa.Array]:
            found = [classify(t.as_py()) for t in texts]
            lang, score, accepted = zip(*found) if found else ((), (), ())
            return [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]

        return identify

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    return add_columns(docs, text, fields, start)


def predict_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, accepted`` for every document.

    Documents whose ``crc32(doc_id)`` is a multiple of ``folds`` are held out of training, so
    their predictions measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    dictionaries = fit_dictionaries(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(rows, dictionaries).drop("text")
