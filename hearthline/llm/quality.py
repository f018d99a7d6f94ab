"""Document quality classifier: ordinal regression on graded ratings with hashed text features.

Vocabulary features (word and stem presence) capture content, such as abusive language. Word shape
frequencies capture style, such as lists, all caps or consecutive repeated words. The model is
fitted on a bounded sample of rated documents and applied to full texts without a shuffle.

Null text is treated as empty. Ratings with a null ID or grade, or with no matching document, are
ignored. If an ID has multiple ratings, the lowest is used. Rows are scored independently,
regardless of ID. With no ratings, the expected grade is null and every document is selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm import ordinal, ragged
from hearthline.llm.batches import apply_to_texts
from hearthline.llm.ordinal import OrdinalModel, SparseRows
from hearthline.llm.words import WHITESPACE_TABLE, Words, mix64, slot_counts

TOXIC, JUNK, CLEAN = range(3)

MAX_RATINGS = 10_000
MAX_FEATURE_ENTRIES = 6_000_000

_SLOT_BITS = 22
_STEM_BYTES = (4, 6)
_MAX_SHAPE_LENGTH = 16
# A shape that covers 25% of the words gets the same feature value as the presence of one word.
_SHAPE_FREQUENCY_SCALE = 4

# Character class of each byte: uppercase, other letter or digit. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def ratings_from_flags(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the ``quality`` and ``toxic`` flags.

    Toxic is the lowest grade. The grade is null when a flag needed to determine it is null.
    """
    non_toxic_grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, CLEAN
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def _count_hashed_features(
    families: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    rows = np.concatenate([rows for rows, _ in families])
    hashes = [
        mix64(mix64(values) + np.uint64(salt))
        for salt, (_, values) in enumerate(families, 1)
    ]
    return slot_counts(rows, np.concatenate(hashes), _SLOT_BITS)


def _extract_vocabulary_features(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    words = Words(texts)
    rows = ragged.row_indices(words.counts)
    lengths = words.ends - words.starts
    stems = [
        (rows[lengths > size], words.heads(size)[lengths > size])
        for size in _STEM_BYTES
    ]
    row, slot, _ = _count_hashed_features([(rows, words.hashes()), *stems])
    return row, slot, np.ones(len(row))


def _extract_shape_features(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    words = Words(texts, WHITESPACE_TABLE)
    rows = ragged.row_indices(words.counts)
    hashes = words.hashes()
    data = np.frombuffer(words.data, np.uint8)
    boundary_classes = (
        _BYTE_CLASSES[data[words.starts]] << 8 | _BYTE_CLASSES[data[words.ends - 1]]
    )
    lengths = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).view(np.uint64)
    repeat_rows = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    families = [
        (rows, boundary_classes),
        (rows, lengths),
        (repeat_rows, np.zeros(len(repeat_rows), np.uint64)),
    ]
    row, slot, count = _count_hashed_features(families)
    # Smooth the denominator by 1 to avoid extreme frequencies in very short texts.
    return (
        row,
        slot + 2**_SLOT_BITS,
        _SHAPE_FREQUENCY_SCALE * count / (words.counts[row] + 1),
    )


def extract_text_features(texts: list[bytes]) -> SparseRows:
    """Return a sparse matrix with one row of hashed features per text."""
    return SparseRows(
        len(texts),
        *map(
            np.concatenate,
            zip(_extract_vocabulary_features(texts), _extract_shape_features(texts)),
        ),
    )


def _extract_feature_lists(texts: list[bytes]) -> pa.Array:
    features = extract_text_features(texts)
    order = np.argsort(features.row, kind="stable")
    offsets = np.searchsorted(features.row[order], np.arange(len(texts) + 1))
    columns = features.slot[order].astype(np.int32), features.value[order].astype(
        np.float32
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in columns]
    return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])


def _to_training_matrix(sample: pa.Table) -> tuple[SparseRows, np.ndarray]:
    sizes = pc.list_value_length(sample["slots"]).to_numpy()
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    slots, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("slots", "values")
    )
    return (
        SparseRows(len(sizes), rows, slots, values),
        sample["grade"].to_numpy().copy(),
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rated: int = MAX_RATINGS,
    max_entries: int = MAX_FEATURE_ENTRIES,
    penalty: float = 2.0,
) -> OrdinalModel:
    """Fit a model to the integer ``grade`` in ``ratings``, joined to ``docs`` on ``doc_id``.

    Up to ``max_rated`` ratings are sampled by ID hash. Their documents are collected to the driver
    in hash order, up to a total of ``max_entries`` non-zero features. ``penalty`` is the
    regularization strength: the log-likelihood gain required per unit of weight.
    """
    valid_ratings = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
    min_ratings = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sampled_ratings = min_ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rated
    )
    features = apply_to_texts(
        _extract_feature_lists,
        "text",
        "struct<slots: array<int>, values: array<float>>",
    )
    rated_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    featurized = rated_docs.select(
        "doc_id", "grade", F.xxhash64("text").alias("tie"), features.alias("lists")
    )
    running_window = Window.orderBy(F.xxhash64("doc_id"), "tie").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_totals = featurized.withColumn(
        "entries", F.sum(F.size("lists.slots") + 1).over(running_window)
    )
    sample = with_totals.where(F.col("entries") <= max_entries).select(
        "grade", "lists.*"
    )
    matrix, grades = _to_training_matrix(sample.toArrow())
    return ordinal.fit(matrix, grades, penalty)


def assessment(
    model: OrdinalModel, text: Column | str = "text", min_grade: int = CLEAN
) -> Column:
    """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``)."""

    def score_texts(texts: list[bytes]) -> pa.Array:
        scores = model.scores(extract_text_features(texts))
        expected_grades = pa.array(
            model.expected_grade(scores), pa.float64(), from_pandas=True
        )
        fields = [expected_grades, model.tail_probability(scores, min_grade)]
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability"]
        )

    return apply_to_texts(
        score_texts, text, "struct<expected_grade: double, tail_probability: double>"
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the :func:`assessment` fields and a ``keep`` flag for each row."""
    scored_docs = docs.select(
        "doc_id", assessment(model, "text", min_grade).alias("assessment")
    )
    keep = F.col("assessment.tail_probability") >= min_probability
    return scored_docs.select("doc_id", "assessment.*", keep.alias("keep"))


def select_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to rows with P(grade >= ``min_grade``) >= ``min_probability``, keeping all columns."""
    return docs.where(
        assessment(model, "text", min_grade).tail_probability >= min_probability
    )
