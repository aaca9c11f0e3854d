"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's training vectors
are clustered, so that different kinds of text get their own centroid. A text is assigned the language of the centroid
with the highest cosine similarity, and is rejected if that similarity is far below the expected value for its length.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    countDistinct,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tillroll.llm.arrays import MEBIBYTE, split_batches_by_bytes, run_starts
from tillroll.llm.rows import unused_column_name
from tillroll.llm.tasks import limit_arrow_batch_size, map_batches, release_memory
from tillroll.operators.joins import lookup_join
from tillroll.runtime.scratch import materialize

UNDETERMINED = "und"
REJECTION_THRESHOLD = 0.4
MAX_CENTROIDS = 1024

_NGRAM_LENGTHS = range(2, 5)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Small enough to fit in the CPU cache, and to pack a row index and a feature index into 32 bits.
_BATCH_BYTES = MEBIBYTE // 8
# IDF smoothing: n-grams below this document frequency get about the same weight, so weights do not grow with the corpus.
_RARE_FRACTION = 1 / 4096
_TEXTS_PER_CENTROID = 20
_KMEANS_ITERATIONS = 8
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

# A text's feature indices, and their counts or weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """Fitted model. ``centroids`` has one row per feature and one column per entry of ``languages`` and ``scatter``.

    A text with n n-grams has an expected cosine of ``1 / sqrt(1 + scatter / n)`` with its language's nearest centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatter: np.ndarray


def fit_language_model(
    labelled: DataFrame, sample_per_language: int = 1000, centroids: int = 4
) -> LanguageModel:
    """Fit the IDF on every ``text`` that has a ``lang``, and the centroids on a bounded sample of them.

    The sample has at most ``sample_per_language`` distinct, untruncated texts per language. Sampling uses a hash of the
    text, so it is independent of ids and partitioning. Rows without a language or any letters are ignored; if none
    remain, the model has no languages. To bound the model size, requesting more than ``MAX_CENTROIDS`` centroids in
    total raises ``ValueError``.
    """
    labelled = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample = map_batches(
        _sample_per_language(labelled, sample_per_language),
        _with_ngrams,
        "lang string, draw double, features binary, counts binary",
    )
    sample = materialize(sample)
    num_texts, num_languages = sample.agg(count("*"), countDistinct("lang")).first()
    if num_languages * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages with {centroids} centroids each are more than {MAX_CENTROIDS}"
        )
    if not num_texts:
        return LanguageModel(
            np.ones(_NUM_FEATURES, np.float32),
            np.zeros((_NUM_FEATURES, 0), np.float32),
            [],
            np.zeros(0),
        )

    idf = _compute_idf(labelled)
    clusters = sample.groupBy("lang").applyInArrow(
        lambda group: _fit_spherical_kmeans(group, idf, centroids),
        "lang string, number long, total binary, scatter double",
    )
    clusters = sorted(clusters.collect())
    cluster_sums = np.array(
        [np.frombuffer(cluster.total, np.float32) for cluster in clusters]
    )
    selected_indices = _select_consistent_clusters(
        cluster_sums,
        np.unique([cluster.lang for cluster in clusters], return_inverse=True)[1],
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(_normalize_rows(cluster_sums[selected_indices]).T),
        [clusters[index].lang for index in selected_indices],
        np.array([clusters[index].scatter for index in selected_indices]),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, reject_below: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Classify each row by its text alone, returning ``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text is rejected if its score is less than ``reject_below`` times the expected score for its length; it is still
    assigned the nearest language. Ties are broken alphabetically. A text that is null or has no letters is labelled
    ``und`` with score 0 and rejected. A model without languages labels other texts ``und`` too, without rejecting them.
    Texts are never truncated, null and duplicate ids have no effect, and empty input returns no rows.
    """
    predictions = _with_prediction(
        docs.select("doc_id", "text"), "prediction", model, reject_below
    )
    return predictions.select("doc_id", "prediction.*")


def drop_rejected(
    docs: DataFrame, model: LanguageModel, reject_below: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns of ``docs``."""
    prediction_col = unused_column_name(docs, "prediction")
    return (
        _with_prediction(docs, prediction_col, model, reject_below)
        .filter(~col(prediction_col)["rejected"])
        .drop(prediction_col)
    )


def _with_prediction(
    docs: DataFrame, prediction_col: str, model: LanguageModel, reject_below: float
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = partial(
            _classify, LanguageModel(*broadcast_model.value), reject_below
        )
        letter_table = _letter_table()
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in text_batches:
            yield pa.array(
                [
                    classify(count_vector)
                    for count_vector in _count_ngrams(texts, letter_table)
                ],
                result_type,
            )
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(prediction_col, predict("text"))


def _classify(
    model: LanguageModel, reject_below: float, counted: SparseVector
) -> tuple[str, float, bool]:
    num_ngrams = int(counted[1].sum())
    if not num_ngrams or not model.languages:
        return UNDETERMINED, 0.0, not num_ngrams
    features, weights = _tfidf_vector(counted, model.idf)
    cosines = weights @ model.centroids.take(features, axis=0)
    nearest = cosines.argmax()
    expected_score = (1 + model.scatter[nearest] / num_ngrams) ** -0.5
    return (
        model.languages[nearest],
        min(float(cosines[nearest]), 1.0),
        bool(cosines[nearest] < reject_below * expected_score),
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute the IDF of every feature. Each task emits at most one row per feature, regardless of its input size."""
    partial_counts = map_batches(
        labelled.select("text"),
        _count_document_frequencies,
        "feature long, holders long",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    counts = np.bincount(
        totals["feature"].to_numpy(), totals["holders"].to_numpy(), _NUM_FEATURES + 1
    )
    doc_freqs = counts[:_NUM_FEATURES]
    num_texts = counts[_NUM_FEATURES]
    return (
        np.log((1 + num_texts) / (1 + doc_freqs + _RARE_FRACTION * num_texts)).astype(
            np.float32
        )
        + 1
    )


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Take a bottom-k hash sample per language, prefiltering to about twice ``sample_size`` texts before the shuffle."""
    sampling_rates = labelled.groupBy("lang").agg(
        ((2 * sample_size + 20) / approx_count_distinct("text")).alias("rate")
    )
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit("sample"), "text"), 11) / float(1 << 53)
    )
    return (
        lookup_join(hashed, sampling_rates, ["lang"])
        .filter(col("draw") < col("rate"))
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(col("place") <= sample_size)
        .select("lang", "draw", "text")
    )


def _letter_table() -> np.ndarray:
    """Build a lookup table that maps each code point to itself if it is a letter and to 0 otherwise."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def _count_ngrams(column: pa.Array, letter_table: np.ndarray) -> Iterator[SparseVector]:
    """Yield each text's hashed n-gram counts, after lowercasing and collapsing non-letter runs to one boundary marker."""
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": column.cast(pa.large_binary()).fill_null(b"")})],
        _BATCH_BYTES,
    ):
        texts = [
            f" {text.decode(errors='replace').lower()} "
            for text in batch["text"].to_pylist()
        ]
        symbols = letter_table.take(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
        row_prefixes = np.repeat(row_start_keys[:-1], [len(text) for text in texts])
        keep_mask = np.append(
            True,
            (symbols[1:] != 0)
            | (symbols[:-1] != 0)
            | (row_prefixes[1:] != row_prefixes[:-1]),
        )
        symbols = symbols[keep_mask]
        row_prefixes = row_prefixes[keep_mask]

        keys = []
        hashes = (symbols + 1) * _HASH_MULTIPLIER
        for length in _NGRAM_LENGTHS:
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + symbols[length - 1 :]
            ) * _HASH_MULTIPLIER
            end_prefixes = row_prefixes[length - 1 :]
            keys.append(
                (end_prefixes | hashes >> (32 - _FEATURE_BITS))[
                    end_prefixes == row_prefixes[: len(end_prefixes)]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(
            np.float32
        )
        features = keys.astype(np.uint16)
        offsets = np.searchsorted(keys, row_start_keys)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield features[start:end], counts[start:end]


def _tfidf_vector(counted: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = counted
    weights = (1 + np.log(counts)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _with_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, counts = zip(
            *_count_ngrams(batch["text"], _letter_table()), strict=True
        )
        with_features = batch.drop_columns("text").append_column(
            "features", pa.array([row.tobytes() for row in features])
        )
        yield with_features.append_column(
            "counts", pa.array([row.tobytes() for row in counts])
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each feature. The extra index ``_NUM_FEATURES`` holds the total number of texts."""
    doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
    letter_table = _letter_table()
    for batch in batches:
        doc_freqs[_NUM_FEATURES] += len(batch)
        for features, _ in _count_ngrams(batch["text"], letter_table):
            doc_freqs[features] += 1
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample and return each cluster's vector sum."""
    count_vectors = [
        (
            np.frombuffer(row["features"], np.uint16),
            np.frombuffer(row["counts"], np.float32),
        )
        for row in sample.sort_by("draw").to_pylist()
    ]
    vectors = [_tfidf_vector(row, idf) for row in count_vectors]
    assignments = np.arange(len(vectors)) % max(
        1, min(max_clusters, len(vectors) // _TEXTS_PER_CENTROID)
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _dot_products(
            vectors, _normalize_rows(_sum_by_cluster(vectors, assignments))
        ).argmax(axis=1)
        if (nearest == assignments).all():
            break
        assignments = np.unique(nearest, return_inverse=True)[1]
    cluster_sums = _sum_by_cluster(vectors, assignments)

    # Leave-one-out: exclude each text from its own cluster so that it is scored like unseen data.
    own_cluster_dots = _dot_products(vectors, cluster_sums)[
        np.arange(len(vectors)), assignments
    ]
    loo_squared_norms = np.maximum(
        (cluster_sums**2).sum(axis=1)[assignments] - 2 * own_cluster_dots + 1, 1e-3
    )
    cosines = np.clip((own_cluster_dots - 1) / np.sqrt(loo_squared_norms), 1e-3, 1)
    scatter = float(
        np.median([counts.sum() for _, counts in count_vectors] * (cosines**-2 - 1))
    )
    lang = sample["lang"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"lang": lang, "number": n, "total": total.tobytes(), "scatter": scatter}
            for n, total in enumerate(cluster_sums)
        ]
    )


def _sum_by_cluster(
    vectors: Sequence[SparseVector], assignments: np.ndarray
) -> np.ndarray:
    cluster_sums = np.zeros((assignments.max() + 1, _NUM_FEATURES), np.float32)
    for (features, weights), cluster in zip(vectors, assignments, strict=True):
        cluster_sums[cluster][features] += weights
    return cluster_sums


def _dot_products(vectors: Sequence[SparseVector], matrix: np.ndarray) -> np.ndarray:
    transposed = np.ascontiguousarray(matrix.T)
    return np.array(
        [weights @ transposed.take(features, axis=0) for features, weights in vectors]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _select_consistent_clusters(
    cluster_sums: np.ndarray, language_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of the clusters to keep, treating those nearer to another language's mean as mislabelled."""
    is_own_language = language_ids[:, None] == np.arange(language_ids.max() + 1)
    cosines = (
        _normalize_rows(cluster_sums)
        @ _normalize_rows(is_own_language.T @ cluster_sums).T
    )
    best_per_language = np.where(is_own_language, cosines, -1).argmax(axis=0)
    return np.union1d(
        np.flatnonzero(cosines.argmax(axis=1) == language_ids), best_per_language
    )
