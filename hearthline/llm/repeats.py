"""Find long exact repeats by partitioning the suffixes of a corpus into groups that fit in memory.

A repeat of at least ``window`` units is a run of matching windows, and matching windows have
anchors with the same prefix (see ``anchors``). Only suffixes at anchors therefore need to be
shuffled. Each is partitioned by prefix as a *piece*: the text of all windows that selected that
anchor. A suffix array or suffix tree over each group then finds every match of those windows.
Hashes are used only for partitioning; matches are verified against the text.

1. Count prefixes without shuffling their text, and prune windows whose prefix occurs only once.
2. Split the remaining candidate segments into pieces.
3. Replace skewed prefixes (those with too many pieces) with longer ones: deduplicate their pieces
   and split them again. In the worst case the prefix grows to the full window, which leaves one
   distinct piece per group.
4. Emit each group's unmatched (*fresh*) windows. Every other window in the candidate segments is
   a repeat, so deduplicated copies never need to be looked up again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm import ragged
from hearthline.llm.anchors import TokenSequence, find_anchor_runs
from hearthline.llm.batches import map_batches, map_rows, iter_text_slices
from hearthline.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    checkpoint_to_table,
)
from hearthline.operators.joins import join_salted

GROUP_SIZE = 1000

_RANGES_SCHEMA = f"{ROW_KEY_SCHEMA}, first int, stop int"
_SEGMENTS_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, copies bigint, text binary"
_PIECES_SCHEMA = f"{_SEGMENTS_SCHEMA}, lead int, size int, prefix bigint"
_SPANS_SCHEMA = f"{ROW_KEY_SCHEMA}, spans array<struct<start: int, stop: int>>"

Span = tuple[int, int]


class Piece(NamedTuple):
    """A document slice of ``size`` units starting at ``start``, anchored ``lead`` units in.

    It represents the first of ``copies`` identical pieces. Pieces sort in corpus order.
    """

    row_id: int
    row_hash: int
    start: int
    copies: int
    text: bytes
    lead: int
    size: int


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _deduplicate_pieces(pieces: Iterable[Piece]) -> list[Piece]:
    pieces_by_text = {}
    for piece in pieces:
        if existing := pieces_by_text.get(piece.text):
            piece = min(piece, existing)._replace(copies=piece.copies + existing.copies)
        pieces_by_text[piece.text] = piece
    return list(pieces_by_text.values())


def _deduplicate_pieces_globally(pieces: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*ROW_KEY, "start")).alias("first")
    deduplicated = pieces.groupBy("text").agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return deduplicated.select("first.*", "copies", "text")


def _collect_range_bounds(*tag_cols: str) -> Column:
    """Aggregate range endpoints into a sorted array, deduplicating by range and ``tag_cols``."""
    ranges = F.collect_set(F.struct("first", "stop", *tag_cols))
    return F.sort_array(F.concat(ranges["first"], ranges["stop"])).alias("bounds")


@dataclass(frozen=True)
class RepeatSearch:
    """Distributed search for repeats of at least ``window`` units.

    ``match`` receives the distinct pieces of one group (at most ``group_size``) and returns the
    spans of repeated units in each piece.
    """

    units: type[TokenSequence]
    window: int
    match: Callable[[list[Piece]], Sequence[Iterable[Span]]]
    group_size: int = GROUP_SIZE

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the row key and maximal repeated ``spans`` of each document that has repeats."""
        if self.window < 1 or self.group_size < 1:
            raise ValueError(
                "The length of a repeat and the size of a group must be positive."
            )
        segments = checkpoint_to_table(
            self._suspect_stretches(select_keyed_texts(docs)), "stretches"
        )
        groups = (
            self._pieces(segments).repartition("prefix").sortWithinPartitions("prefix")
        )
        unmatched_ranges = map_rows(groups, self._fresh, _RANGES_SCHEMA)
        candidate_ranges = segments.selectExpr(
            *ROW_KEY, "start AS first", "stop", "false AS is_fresh"
        )
        ranges = candidate_ranges.union(
            unmatched_ranges.withColumn("is_fresh", F.lit(True))
        )
        bounds = ranges.groupBy(*ROW_KEY).agg(_collect_range_bounds("is_fresh"))
        # Avoid a broadcast join: spans grow with the corpus and are far larger in memory than on disk.
        return checkpoint_to_table(
            map_rows(bounds, self._covered_units, _SPANS_SCHEMA), "repeats"
        ).hint("merge")

    def _prefix_lengths(self) -> list[int]:
        """Return prefix lengths from 1/4 of the window up, each adding about 3/4 of the rest."""
        remainders = [self.window - max(1, self.window // 4)]
        while remainders[-1]:
            remainders.append(remainders[-1] // 4)
        return [self.window - remainder for remainder in remainders]

    def _suspect_stretches(self, texts: DataFrame) -> DataFrame:
        runs = map_batches(texts, self._runs, f"{_RANGES_SCHEMA}, prefix bigint")
        location_aggs = [
            F.min(name).alias(name) for name in (*ROW_KEY, "first", "stop")
        ]
        unique_runs = (
            runs.groupBy("prefix")
            .agg(F.count("*").alias("runs"), *location_aggs)
            .where("runs = 1")
        )
        joined = texts.join(
            unique_runs.groupBy(*ROW_KEY).agg(_collect_range_bounds()), ROW_KEY, "left"
        )
        return map_batches(joined, self._stretches, f"{_SEGMENTS_SCHEMA}, stop int")

    def _pieces(self, segments: DataFrame) -> DataFrame:
        finalized_dfs = []
        for length in self._prefix_lengths():
            pieces = checkpoint_to_table(
                map_batches(segments, partial(self._cut, length), _PIECES_SCHEMA),
                "pieces",
            )
            prefix_counts = pieces.groupBy("prefix").count()
            skewed_prefixes = checkpoint_to_table(
                prefix_counts.where(F.col("count") > self.group_size),
                "crowded-prefixes",
            )
            if skewed_prefixes.isEmpty():
                break
            non_skewed_pieces, skewed_pieces = (
                join_salted(
                    pieces, skewed_prefixes, ["prefix"], F.hash("row_id", "start"), how
                )
                for how in ("anti", "semi")
            )
            finalized_dfs.append(non_skewed_pieces)
            segments = _deduplicate_pieces_globally(skewed_pieces)
        else:
            pieces = map_batches(
                segments, partial(self._cut, self.window), _PIECES_SCHEMA
            )
        return reduce(DataFrame.unionByName, finalized_dfs, pieces)

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, texts in iter_text_slices(batches):
            units = self.units(texts)
            runs = find_anchor_runs(units, self.window, self._prefix_lengths()[0])
            row_start = units.offsets[runs.row]
            keys = batch.select(ROW_KEY).take(runs.row).columns
            yield [*keys, runs.first - row_start, runs.stop - row_start, runs.prefix]

    def _stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield candidate segments: the text of windows outside the pruned ranges in ``bounds``."""
        for batch, texts in iter_text_slices(batches):
            units = self.units(texts)
            pruned_bounds = batch["bounds"].flatten().to_numpy()
            counts = batch["bounds"].value_lengths().fill_null(0).to_numpy() // 2
            offsets = ragged.row_offsets(counts)
            first = np.insert(pruned_bounds[1::2], offsets[:-1], 0)
            stop = np.insert(
                pruned_bounds[::2],
                offsets[1:],
                np.diff(units.offsets) - self.window + 1,
            )
            row, first, stop = np.stack([ragged.row_indices(counts + 1), first, stop])[
                :, first < stop
            ]
            row_start = units.offsets[row]
            text = list(
                units.cut(row_start + first, row_start + stop + self.window - 1)
            )
            yield [
                *batch.select(ROW_KEY).take(row).columns,
                first,
                np.ones_like(row),
                text,
                stop,
            ]

    def _cut(
        self, prefix_length: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        """Split segments into pieces, deduplicating map-side as periodic text has many copies."""
        for batch, texts in iter_text_slices(batches):
            units = self.units(texts)
            runs = find_anchor_runs(units, self.window, prefix_length)
            row_id, row_hash, start, copies = (
                batch[name].to_numpy()[runs.row]
                for name in (*ROW_KEY, "start", "copies")
            )
            start = start + runs.first - units.offsets[runs.row]
            size = runs.stop - runs.first + self.window - 1
            text_to_id = {}
            piece_texts = units.cut(runs.first, runs.first + size)
            text_ids = np.fromiter(
                (text_to_id.setdefault(text, len(text_to_id)) for text in piece_texts),
                np.int64,
            )
            order = np.lexsort((start, row_hash, row_id, text_ids))
            first_indices = order[
                np.searchsorted(text_ids[order], np.arange(len(text_to_id)))
            ]
            yield [
                *(column[first_indices] for column in (row_id, row_hash, start)),
                np.bincount(text_ids, copies).astype(np.int64),
                list(text_to_id),
                *(column[first_indices] for column in (runs.lead, size, runs.prefix)),
            ]

    def _fresh(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(-1)):
            pieces = _deduplicate_pieces(Piece(*row[:-1]) for row in group)
            for piece, spans in zip(pieces, self.match(pieces)):
                gap_start = 0
                for start, stop in [*sorted(spans), (piece.size - self.window + 1, 0)]:
                    if gap_start < start:
                        yield piece.row_id, piece.row_hash, piece.start + gap_start, piece.start + start
                    gap_start = max(gap_start, stop - self.window + 1)

    def _covered_units(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the spans of units covered by each document's repeated windows.

        Unmatched ranges are nested within candidate segments, so consecutive pairs of their sorted
        endpoints delimit the repeated windows. Overlapping or adjacent spans are merged.
        """
        for *key, bounds in rows:
            spans = []
            for first, stop in bounds.reshape(-1, 2).tolist():
                if first < stop:
                    start = spans.pop()[0] if spans and first <= spans[-1][1] else first
                    spans.append((start, stop + self.window - 1))
            if spans:
                yield *key, spans


def complement_spans(spans: Iterable[Span], size: int) -> list[Span]:
    """Return the ranges in ``[0, size)`` not covered by ``spans``, which must be sorted."""
    bounds = [0, *chain.from_iterable(spans), size]
    return [
        (start, stop) for start, stop in zip(bounds[::2], bounds[1::2]) if start < stop
    ]


def text_without_spans(remove_spans: Callable[[bytes, list[Span]], bytes]) -> Column:
    """Apply ``remove_spans`` to the bytes of ``doc.text``. Return null if ``spans`` is null."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = [
            doc_spans
            and remove_spans(
                text.as_py(), [(span["start"], span["stop"]) for span in doc_spans]
            )
            for text, doc_spans in zip(texts, spans.to_pylist())
        ]
        return pa.array(cleaned_texts, pa.binary())

    return remove_spans_udf(
        F.when(F.col("spans").isNotNull(), F.col("doc.text").cast("binary")), "spans"
    )


def count_units_in_spans() -> Column:
    """Return the number of units covered by ``spans``, or 0 if it is null."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate("spans", zero, lambda acc, span: acc + span.stop - span.start), zero
    )
