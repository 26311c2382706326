"""Toxicity scoring with a k-nearest-neighbour classifier over exact TF-IDF cosine similarity.

With the full vocabulary, a text's nearest neighbours share its topic whether or not they are toxic. The vectors are
therefore restricted to terms associated with the label, the usual feature selection for kNN text classifiers (Yang and
Pedersen, ICML 1997). Spark selects these terms from the examples and computes their document frequencies over the whole
corpus. Each task then searches a broadcast block-max index of the examples. Votes are weighted by similarity and
calibrated to probabilities with a logistic regression. The calibration examples are held out from feature selection,
and each is excluded from its own neighbours.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.llm.frames import ModelBroadcast, sample_labelled_examples
from consensa.llm.neighbours import BlockMaxIndex
from consensa.llm.ordinal import fit_ordinal
from consensa.llm.ragged import (
    SparseRows,
    lengths_to_offsets,
    count_terms,
    offsets_to_row_indices,
    sparse_from_arrow,
    sparse_to_arrow,
    to_list_array,
)
from consensa.llm.words import (
    ALPHANUMERIC_TABLE,
    HashedWords,
    apply_text_udf,
    to_lowercase,
    hash_words,
)

# A term is selected if its log-likelihood ratio is significant at p = 0.0001 and it is at least MIN_RISK_RATIO times
# as likely to appear in a toxic text as in a clean one.
MIN_LIKELIHOOD_RATIO = 15.1
MIN_RISK_RATIO = 10.0

_CALIBRATION_FOLDS = 5
_CALIBRATION_PENALTY = 0.05
_COUNTS_SCHEMA = "struct<terms: array<long>, weights: array<long>>"
_NEIGHBOURS_SCHEMA = "array<struct<doc_id: long, similarity: double, toxic: int>>"


class ToxicityModel(NamedTuple):
    """A fitted kNN model: sorted term hashes and their ``idf``, the indexed examples, and calibration coefficients."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    k: int = 15,
    max_examples: int = 50_000,
    max_bytes: int = 128 << 20,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a ``k``-nearest-neighbour toxicity model on ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    To bound the model size, the training sample is limited to ``max_examples`` untruncated texts and ``max_bytes``, and
    the vocabulary to ``max_terms`` terms. See ``sample_labelled_examples`` for how nulls and duplicates are handled.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    examples = sample_labelled_examples(
        documents, binary_labels, "toxic", max_examples, max_bytes
    )
    is_calibration = F.pmod("rank", F.lit(_CALIBRATION_FOLDS)) == 0
    vocabulary = _select_toxic_terms(examples.filter(~is_calibration), max_terms)
    counts = apply_text_udf(
        lambda texts: sparse_to_arrow(_count_words(texts, vocabulary)), _COUNTS_SCHEMA
    )
    idf = _compute_idf(documents, counts["terms"], len(vocabulary))

    features = examples.select(
        "rank", F.col("doc_id").cast("long"), "label", counts.alias("counts")
    )
    # Sort by most frequent term so that similar examples share index blocks, which keeps the block-max bounds tight.
    main_term = F.array_max(F.arrays_zip("counts.weights", "counts.terms"))[
        "terms"
    ].alias("main_term")
    table = features.select("rank", "doc_id", "label", main_term, "counts.*").toArrow()
    table = table.sort_by([("main_term", "ascending"), ("rank", "ascending")])
    index = BlockMaxIndex(_to_tfidf_vectors(sparse_from_arrow(table), idf))
    model = ToxicityModel(
        vocabulary, idf, index, table["doc_id"].to_numpy(), table["label"].to_numpy(), k
    )
    return _calibrate(model, examples.filter(is_calibration))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, uncalibrated ``vote`` and nearest neighbours (``evidence``).

    ``evidence`` lists each neighbour's ``doc_id``, ``similarity`` and ``toxic`` label, nearest first, with ties broken
    by a hash of the example text. The score depends only on the full text, so identical texts get the same score even
    if their ids are null or duplicated. A text that is null, empty or has no vocabulary terms has no evidence and is
    scored with a vote of 0. If the training examples had fewer than two classes, every score is their smoothed toxic
    rate. Empty input gives empty output.
    """
    neighbours = documents.select(
        "doc_id", _nearest_neighbours(documents, model, model.k).alias("evidence")
    )
    score = 1 / (1 + F.exp(-(model.slope * F.col("vote") + model.intercept)))
    return neighbours.withColumn(
        "vote", _weighted_toxic_vote(F.col("evidence"))
    ).select("doc_id", score.alias("score"), "vote", "evidence")


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms associated with the toxic label, by Dunning's log-likelihood ratio."""
    n_total, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_total):
        return np.zeros(0, np.int64)
    words = apply_text_udf(
        lambda texts: to_list_array(*_tokenise(texts)), "array<long>"
    )
    by_word = examples.select(
        "label", F.explode(F.array_distinct(words)).alias("word")
    ).groupBy("word")
    label_counts = by_word.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    n_clean = n_total - n_toxic
    alt_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    llr = 2 * (alt_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_clean)))
    significant_terms = label_counts.filter(
        (toxic / n_toxic >= MIN_RISK_RATIO * clean / n_clean)
        & (llr >= MIN_LIKELIHOOD_RATIO)
    )
    return np.sort(
        significant_terms.orderBy(llr.desc(), "word")
        .limit(max_terms)
        .select("word")
        .toArrow()["word"]
        .to_numpy()
    )


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the toxic and clean counts at their maximum-likelihood rate."""
    return sum(
        F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
        for count in (toxic, clean)
    )


def _compute_idf(documents: DataFrame, terms: Column, n_terms: int) -> np.ndarray:
    doc_counts = (
        documents.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), n_terms
    )
    return 1 + np.log((1 + documents.count()) / (1 + doc_frequencies))


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    if not len(model.vocabulary):
        n_toxic = int(model.labels.sum())
        return model._replace(
            intercept=float(
                np.log((n_toxic + 0.1) / (len(model.labels) - n_toxic + 0.9))
            )
        )
    neighbours = examples.select(
        "rank",
        "doc_id",
        "label",
        _nearest_neighbours(examples, model, model.k + 1).alias("near"),
    )
    leave_one_out = F.slice(
        F.filter("near", lambda example: example["doc_id"] != F.col("doc_id")),
        1,
        model.k,
    )
    table = (
        neighbours.select(
            "rank", "label", _weighted_toxic_vote(leave_one_out).alias("vote")
        )
        .toArrow()
        .sort_by("rank")
    )
    # Add a pseudo-observation at each extreme to keep the slope finite and positive when there are few examples.
    votes = np.append(table["vote"].to_numpy(), [0, 1])
    labels = np.append(table["label"].to_numpy(), [0, 1])
    features = SparseRows(
        np.zeros(len(votes), np.int64), votes, np.arange(len(votes) + 1)
    )
    (slope,), (threshold,) = fit_ordinal(
        features, labels, n_terms=1, n_grades=2, penalty=_CALIBRATION_PENALTY
    )
    return model._replace(slope=float(slope), intercept=float(-threshold))


def _weighted_toxic_vote(neighbours: Column) -> Column:
    """Return the toxic fraction of the neighbours, each weighted by its squared similarity.

    Adding 1 to the denominator keeps the vote low when all neighbours are distant.
    """

    def sum_weights(examples: Column) -> Column:
        return F.aggregate(
            examples, F.lit(0.0), lambda acc, example: acc + example["similarity"] ** 2
        )

    return sum_weights(F.filter(neighbours, lambda example: example["toxic"] == 1)) / (
        sum_weights(neighbours) + 1
    )


def _nearest_neighbours(documents: DataFrame, model: ToxicityModel, k: int) -> Column:
    broadcast_model = ModelBroadcast(documents.sparkSession, model)
    return apply_text_udf(
        lambda texts: _search_index(texts, broadcast_model.value, k), _NEIGHBOURS_SCHEMA
    )


def _search_index(texts: list[bytes], model: ToxicityModel, k: int) -> pa.ListArray:
    terms, weights, offsets = _to_tfidf_vectors(
        _count_words(texts, model.vocabulary), model.idf
    )
    empty_result = np.zeros(0, np.int64), np.zeros(0)
    results = [
        (
            model.index.nearest(terms[start:end], weights[start:end], k)
            if end > start
            else empty_result
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    rows, similarities = map(np.concatenate, zip(*results))
    columns = [model.doc_ids[rows], similarities, model.labels[rows]]
    neighbours = pa.StructArray.from_arrays(columns, ["doc_id", "similarity", "toxic"])
    return to_list_array(
        neighbours,
        lengths_to_offsets([len(neighbour_rows) for neighbour_rows, _ in results]),
    )


def _tokenise(texts: list[bytes]) -> HashedWords:
    hashes, offsets = hash_words(
        [to_lowercase(text) for text in texts], ALPHANUMERIC_TABLE
    )
    return HashedWords(hashes.view(np.int64), offsets)


def _count_words(texts: list[bytes], vocabulary: np.ndarray) -> SparseRows:
    hashes, offsets = _tokenise(texts)
    terms = pc.index_in(hashes, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocab_indices = np.flatnonzero(terms >= 0)
    return count_terms(
        np.searchsorted(offsets, in_vocab_indices, "right") - 1,
        terms[in_vocab_indices],
        len(texts),
    )


def _to_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    rows = offsets_to_row_indices(counts.bounds)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, np.square(weights)))[rows]
    )
