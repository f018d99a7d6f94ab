"""Assemble WARC records into one nested row per capture.

Records from one fetch can span multiple files and reference each other via ``WARC-Concurrent-To``.
Link direction varies by crawler: the response may reference the request or vice versa, and metadata
may reference either. All directions are resolved. Joins use only ids, so payloads shuffle once.

Records are deduplicated. A record shared by several captures is nested in each, but a reference to
it does not link a companion (request or metadata record) to any of them. Unmatched companions get
their own row, so none are lost, and a record with a null id is identified by a content hash. Other
record types, such as ``warcinfo``, are not part of a fetch and are filtered out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.corpus import checkpoint_to_table
from hearthline.operators.joins import join_salted, salt_mask_agg

_CAPTURE_TYPES = ("response", "resource", "revisit")
_COMPANION_TYPES = ("request", "metadata")


def _resolve_companion_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Map each companion whose ``target`` is in ``members`` to that target's capture.

    Targets are aggregated to one row each before the join, so it cannot fan out ``links``.
    """
    member_targets = members.withColumnRenamed("record_id", "target")
    min_id = F.min("capture_id")
    max_id = F.max("capture_id")
    is_capture = F.bool_or(F.col("target") == F.col("capture_id"))
    capture_id = F.when(is_capture, F.col("target")).when(min_id == max_id, min_id)
    by_target = member_targets.unionByName(links, allowMissingColumns=True).groupBy(
        "target"
    )
    target_captures = by_target.agg(
        F.when(F.count("record_id") > 0, capture_id).alias("capture_id"),
        salt_mask_agg("record_id"),
    )
    joined = join_salted(
        links, target_captures.dropna(), ["target"], "record_id", "inner"
    )
    return joined.select("record_id", "capture_id")


def _members(captures: DataFrame, companions: DataFrame) -> DataFrame:
    """Map each ``record_id`` to its ``capture_id``, via at most one intermediate companion."""
    member_ids = F.array_append("concurrent_to", F.col("record_id"))
    direct = captures.select(
        F.explode(member_ids).alias("record_id"), F.col("record_id").alias("capture_id")
    )
    links = companions.select(
        "record_id", F.explode("concurrent_to").alias("target")
    ).distinct()
    return direct.union(
        _resolve_companion_links(
            links, direct.union(_resolve_companion_links(links, direct))
        )
    ).distinct()


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records by ``capture_id`` into a ``capture`` plus ``requests`` and ``metadata`` arrays.

    A capture is a response, resource or revisit. Records are nested with all their columns.
    """
    record_id = F.coalesce("record_id", F.sha2(F.to_json(F.struct("*")), 256))
    records = checkpoint_to_table(records.withColumn("record_id", record_id), "records")
    captures = records.where(F.col("record_type").isin(*_CAPTURE_TYPES))
    companions = records.where(F.col("record_type").isin(*_COMPANION_TYPES))

    record = F.struct(*records.columns).alias("record")
    members = _members(captures, companions)
    joined = (
        companions.distinct()
        .select("record_id", record)
        .join(members, "record_id", "left")
    )
    keyed_records = captures.select(
        F.col("record_id").alias("capture_id"), record
    ).union(joined.select(F.coalesce("capture_id", "record_id"), "record"))

    def filter_by_type(*types: str) -> Column:
        return F.when(F.col("record.record_type").isin(*types), F.col("record"))

    def collect_sorted(record_type: str) -> Column:
        return F.sort_array(F.collect_list(filter_by_type(record_type)))

    return keyed_records.groupBy("capture_id").agg(
        F.max(filter_by_type(*_CAPTURE_TYPES)).alias("capture"),
        collect_sorted("request").alias("requests"),
        collect_sorted("metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the ``capture`` and ``metadata`` each revisit refers to.

    ``original`` is null for other captures and when the referenced record is missing. The join is
    salted to avoid skew from frequently revisited payloads.
    """
    df = checkpoint_to_table(captures, "captures").withColumn(
        "refers_to", F.col("capture.refers_to")
    )
    revisits = df.where("refers_to IS NOT NULL")
    originals = df.select(
        F.col("capture_id").alias("refers_to"),
        F.struct("capture", "metadata").alias("original"),
    )
    salt_masks = revisits.groupBy("refers_to").agg(salt_mask_agg("capture_id"))
    resolved = join_salted(
        revisits, salt_masks.join(originals, "refers_to"), ["refers_to"], "capture_id"
    )
    non_revisits = df.where("refers_to IS NULL")
    return resolved.unionByName(non_revisits, allowMissingColumns=True).drop(
        "refers_to"
    )


def get_metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of field ``name`` in an array of metadata records, or null."""
    lines = F.array_join(F.transform(metadata, lambda record: record.header), "\n")
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), F.lit("")
    )
