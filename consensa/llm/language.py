"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of concatenated sample passages. A text is assigned the language
whose dictionary compresses it to the fewest bytes, and is rejected if the margin over the runner-up is too small.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consensa.llm.words import ALPHABETIC_TABLE, apply_text_udf, to_lowercase

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_PASSAGE_CHARS = 256
# Compress in independent windows; otherwise a long text would mostly match against itself instead of the dictionary.
_WINDOW_BYTES = 2048
# Zstandard stores a block raw unless compression saves enough. This padding ensures it does, even for a single word.
_FILLER = bytes(32)
# Use lazy matching: the faster strategies miss many dictionary matches, and the optimal ones prefer literals to them.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 5,
    "search_log": 3,
    "hash_log": 16,
    "chain_log": 16,
    "window_log": 19,
}
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, margin: double, rejected: boolean>"
)
_LETTER_CANDIDATE_PATTERN = re.compile(r"[^\W\d_]")


def fit_dictionaries(
    labelled_df: DataFrame, passages_per_lang: int = 256, max_passages: int = 200_000
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a deterministic sample: one passage per text, at a hashed offset.

    Each language gets up to ``passages_per_lang`` distinct passages of 256 characters. ``max_passages`` caps the total,
    split evenly across languages, to bound the model size. Rows with a null language or no letters are ignored, and
    duplicates count once.
    """
    n_starts = F.greatest(F.length("text") - _PASSAGE_CHARS + 1, F.lit(1))
    passage = F.substring(
        "text", (F.pmod(F.xxhash64("text"), n_starts) + 1).cast("int"), _PASSAGE_CHARS
    )
    passages_df = labelled_df.select(
        F.col("lang").cast("string"), passage.alias("passage")
    )
    valid_df = passages_df.filter(
        F.col("lang").isNotNull() & F.col("passage").rlike(r"\p{L}")
    )
    # Keep the minimum hash per language and bucket, so map-side aggregation leaves only a few passages to shuffle.
    hashed_df = valid_df.withColumn("lot", F.xxhash64("passage"))
    buckets_df = hashed_df.groupBy(
        "lang", F.pmod("lot", F.lit(2 * passages_per_lang))
    ).agg(F.min(F.struct("lot", "passage")).alias("won"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("won")).alias("turn")
    sample_df = (
        buckets_df.select("lang", "won.passage", rank)
        .filter(F.col("turn") <= passages_per_lang)
        .orderBy("turn", "lang")
    )
    by_language = defaultdict(list)
    for row in sample_df.limit(max_passages).collect():
        by_language[row.lang].append(_normalise_text(row.passage.encode()))
    return {
        language: b"".join(by_language[language]) for language in sorted(by_language)
    }


def detect_language(
    spark: SparkSession,
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct of ``lang_pred``, a ``score`` from 0 to 1, ``margin`` and ``rejected`` for the whole text.

    The margin is the fraction of bytes saved relative to the runner-up; a single language is compared with an empty
    dictionary. Below ``min_margin`` the text is rejected, but the best prediction is still returned; ties go to the
    first language by name. A text that is null or has no letters is ``und``, scores 0 and is rejected. If there are no
    dictionaries, all other texts are also ``und`` but are not rejected, since there is no evidence against them.
    """
    dictionaries_bc = spark.sparkContext.broadcast(dict(sorted(dictionaries.items())))
    return apply_text_udf(
        lambda texts: _classify_texts(texts, dictionaries_bc.value, min_margin),
        _PREDICTION_SCHEMA,
        text,
    )


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id`` and the ``detect_language`` fields per row, even for null or duplicate ids. Input may be empty."""
    prediction = detect_language(
        documents.sparkSession, "text", dictionaries, min_margin
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _classify_texts(
    texts: list[bytes], dictionaries: Mapping[str, bytes], min_margin: float
) -> pa.StructArray:
    has_letter = np.array([_has_letter(text) for text in texts])
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    margins = np.zeros(len(texts))
    rejected = ~has_letter
    if dictionaries and has_letter.any():
        candidates = [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
        compressors = [_build_compressor(content) for content in candidates]
        sizes = np.array(
            [
                _compressed_sizes(texts[i], compressors)
                for i in np.flatnonzero(has_letter)
            ]
        )
        language_sizes = sizes[:, : len(dictionaries)]
        best = language_sizes.min(axis=1)
        runner_up = np.partition(sizes, 1)[:, 1]
        predictions[has_letter] = np.array(list(dictionaries), object)[
            language_sizes.argmin(axis=1)
        ]
        # The noise in a compressed size is about half its square root, so scale the differences by that amount.
        scaled_diffs = np.maximum(sizes - best[:, None], 0) / (
            np.sqrt(best[:, None]) / 2
        )
        scores[has_letter] = 1 / np.exp(-scaled_diffs).sum(axis=1)
        margins[has_letter] = 1 - best / runner_up
        rejected |= margins < min_margin
    columns = [pa.array(predictions, pa.string()), scores, margins, rejected]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "margin", "rejected"]
    )


def _has_letter(text: bytes) -> bool:
    return any(
        match[0].isalpha()
        for match in _LETTER_CANDIDATE_PATTERN.finditer(text.decode(errors="replace"))
    )


def _normalise_text(text: bytes) -> bytes:
    """Lowercase the text, pad it with spaces and collapse ASCII digits, punctuation and whitespace to single spaces."""
    codes = np.frombuffer(
        b" %b " % to_lowercase(text).translate(ALPHABETIC_TABLE), np.uint8
    )
    in_word = codes != ord(" ")
    return b" " + codes[1:][in_word[1:] | in_word[:-1]].tobytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    parameters = zstandard.ZstdCompressionParameters(
        **_COMPRESSION_PARAMS, **frame_options
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[int]:
    normalised = _normalise_text(text)
    windows = [
        normalised[start : start + _WINDOW_BYTES] + _FILLER
        for start in range(0, len(normalised), _WINDOW_BYTES)
    ]
    return [
        sum(len(compressor.compress(window)) for window in windows)
        for compressor in compressors
    ]
