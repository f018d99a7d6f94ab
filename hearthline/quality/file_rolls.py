"""Compute the files a landing job commits when it rolls by record count and by age.

Each file boundary depends on the previous one, so rolling is sequential within a topic partition.
To parallelize it, offsets are split into chunks. The first new file in a chunk (its entry point)
must start within the first ``max_records`` messages, so each chunk is summarized by the file it
leaves open for every possible entry point. A sequential scan of these small summaries resolves
the actual entry points, and then all chunks list their files independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.operators.chunks import OFFSETS_PER_CHUNK
from hearthline.operators.workers import register_pickle_by_value
from hearthline.sources import tables

register_pickle_by_value(__name__)

# Default roll thresholds, tuned for latency rather than file size.
MAX_RECORDS = 100
MAX_AGE = timedelta(seconds=60)

_CHUNK_KEY = ("partition_no", "chunk")
_SUMMARY_SCHEMA = (
    "partition_no bigint, chunk bigint, head_sent array<bigint>, "
    "open_offset array<bigint>, open_sent array<bigint>, open_records array<bigint>"
)
_ENTRY_SCHEMA = (
    "partition_no bigint, chunk bigint, entry bigint, inherited_offset bigint"
)
_SEGMENT_SCHEMA = (
    "partition_no bigint, first_offset bigint, last_offset bigint, messages bigint, "
    "opened bigint, payload_bytes bigint"
)


def _find_next_file_starts(
    sent_times: np.ndarray, max_records: int, max_age: int
) -> np.ndarray:
    """For a file starting at each message, return the next file's start index (length if none)."""
    size = len(sent_times)
    pending = np.arange(size)
    next_starts = np.minimum(pending + max_records, size)
    for step in range(1, max_records):
        pending = pending[pending + step < size]
        if not len(pending):
            break
        expired = sent_times[pending + step] - sent_times[pending] >= max_age
        next_starts[pending[expired]] = pending[expired] + step
        pending = pending[~expired]
    return next_starts


def _summarize_chunk(
    chunk: pd.DataFrame, max_records: int, max_age: int
) -> pd.DataFrame:
    """Return the file left open at the end of the chunk for each possible entry point."""
    chunk = chunk.sort_values("msg_offset")
    sent_times = chunk["sent"].to_numpy()
    size = len(chunk)
    next_starts = _find_next_file_starts(sent_times, max_records, max_age)
    last_starts = np.where(next_starts < size, next_starts, np.arange(size))
    for _ in range(size.bit_length()):
        last_starts = last_starts[last_starts]
    last_starts = last_starts[:max_records]
    return chunk.head(1)[list(_CHUNK_KEY)].assign(
        head_sent=[sent_times[:max_records]],
        open_offset=[chunk["msg_offset"].to_numpy()[last_starts]],
        open_sent=[sent_times[last_starts]],
        open_records=[size - last_starts],
    )


def _find_entry_points(
    batches: Iterator[pd.DataFrame], max_records: int, max_age: int
) -> Iterator[pd.DataFrame]:
    """Scan sorted summaries and yield how many messages each chunk adds to the already open file."""
    partition_no = None
    for summaries in batches:
        entries = []
        for chunk in summaries.itertuples():
            if chunk.partition_no != partition_no:
                partition_no = chunk.partition_no
                offset = 0
                opened_at = 0
                record_count = max_records
            candidate_times = chunk.head_sent[: max_records - record_count]
            expired = np.flatnonzero(candidate_times - opened_at >= max_age)
            entry = expired[0] if len(expired) else len(candidate_times)
            entries.append((partition_no, chunk.chunk, entry, offset))
            if entry < len(chunk.head_sent):
                offset = chunk.open_offset[entry]
                opened_at = chunk.open_sent[entry]
                record_count = chunk.open_records[entry]
            else:
                record_count += entry
        yield pd.DataFrame(entries, columns=[*_CHUNK_KEY, "entry", "inherited_offset"])


def _list_file_segments(
    chunk: pd.DataFrame, entries: pd.DataFrame, max_records: int, max_age: int
) -> pd.DataFrame:
    """List the chunk's file segments. ``opened`` is 0 for a file opened in an earlier chunk."""
    chunk = chunk.sort_values("msg_offset")
    offsets = chunk["msg_offset"].to_numpy()
    sent_times = chunk["sent"].to_numpy()
    next_starts = _find_next_file_starts(sent_times, max_records, max_age).tolist()
    entry = int(entries["entry"].iloc[0])

    boundaries = [0, entry] if entry else [0]
    while boundaries[-1] < len(chunk):
        boundaries.append(next_starts[boundaries[-1]])
    starts = np.array(boundaries[:-1])
    ends = np.array(boundaries[1:])
    first_offsets = offsets[starts]
    opened_at = sent_times[starts]
    if entry:
        first_offsets[0], opened_at[0] = entries["inherited_offset"].iloc[0], 0
    return pd.DataFrame(
        {
            "partition_no": chunk["partition_no"].iloc[0],
            "first_offset": first_offsets,
            "last_offset": offsets[ends - 1],
            "messages": ends - starts,
            "opened": opened_at,
            "payload_bytes": np.add.reduceat(chunk["bytes"].to_numpy(np.int64), starts),
        }
    )


def roll_raw_files(
    messages: DataFrame,
    max_records: int = MAX_RECORDS,
    max_age: timedelta = MAX_AGE,
    offsets_per_chunk: int = OFFSETS_PER_CHUNK,
) -> DataFrame:
    """Return one row per file the messages would produce, to size a landing job in advance.

    Messages are appended in offset order. A file rolls when it reaches ``max_records``, or when
    the next message was sent ``max_age`` or more after the file's first message.
    """
    limits = (max_records, max_age // clock.MICROSECOND)
    message_metadata = messages.select(
        "partition_no",
        F.expr(f"msg_offset div {offsets_per_chunk}").alias("chunk"),
        "msg_offset",
        clock.period_index("sent_at", clock.MICROSECOND).alias("sent"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes"),
    )
    entries = (
        message_metadata.drop("bytes")
        .groupBy(*_CHUNK_KEY)
        .applyInPandas(lambda chunk: _summarize_chunk(chunk, *limits), _SUMMARY_SCHEMA)
        .repartition("partition_no")
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInPandas(
            lambda summaries: _find_entry_points(summaries, *limits), _ENTRY_SCHEMA
        )
    )
    return (
        message_metadata.groupBy(*_CHUNK_KEY)
        .cogroup(entries.groupBy(*_CHUNK_KEY))
        .applyInPandas(
            lambda chunk, entry: _list_file_segments(chunk, entry, *limits),
            _SEGMENT_SCHEMA,
        )
        .groupBy("partition_no", "first_offset")
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            clock.period_start(F.max("opened"), clock.MICROSECOND).alias("opened_at"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def query_roll_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files the topic produces when rolling at 100 records or 60 seconds."""
    return roll_raw_files(tables.MESSAGES.read(spark, data_dir))
