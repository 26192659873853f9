"""Exact deduplication: counting quotient filters find repeated texts, bytes confirm them.

Every task counts the fingerprints of its texts in a quotient filter: a fingerprint's high
bits name a slot, and only its low bits, the remainder, are stored there with a count. Filters
over the same slots merge without loss by sorting the remainders of each slot together.
Fingerprints counted more than once send their texts on to a comparison byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.shingles import text_chunks
from feedmatch.llm.stored import sent_if_small, stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

#: A filter is cut into ranges of about this many fingerprints, which merge on their own.
RANGE_ROWS = 50_000
SLOT_BITS = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lowered(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Runs of whole texts with A-Z in lower case: the first's index, their bytes, their offsets."""
    for first, data, offsets in text_chunks(texts):
        yield first, _LOWER[data].tobytes(), offsets


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, offsets in lowered(batch["text"]):
            ends = offsets.tolist()
            found += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(found, pa.string()),
             pa.array([int(x[:15], 16) for x in found], pa.int64())], ["doc_id", "text_sha256", "fingerprint"])


def quotient_filter(fingerprints: np.ndarray, counts: np.ndarray, low_bits: int) -> tuple[bytes, bytes, bytes]:
    """A counting quotient filter over fingerprints that agree above ``low_bits``.

    Gives the number of entries of each slot, their remainders in ascending order, and their
    counts. Equal fingerprints are added up.
    """
    order = np.argsort(fingerprints, kind="stable")
    values, counts = fingerprints[order], counts[order]
    start = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    low = values[start] & ((1 << low_bits) - 1)
    slots = np.bincount(low >> (low_bits - SLOT_BITS), minlength=1 << SLOT_BITS)
    remainders = low & ((1 << low_bits - SLOT_BITS) - 1)
    return (slots.astype(np.uint32).tobytes(), remainders.tobytes(), np.add.reduceat(counts, start).tobytes())


def filter_entries(slots: bytes, remainders: bytes, counts: bytes, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The low bits of a filter's fingerprints, in ascending order, and their counts."""
    quotients = np.repeat(np.arange(1 << SLOT_BITS), np.frombuffer(slots, np.uint32))
    return (quotients << (low_bits - SLOT_BITS)) | np.frombuffer(remainders, np.int64), np.frombuffer(counts, np.int64)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of ``fingerprint`` (60 bits) that occur more than once, from merged filters."""
    low_bits = 60 - max(0, (rows // RANGE_ROWS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.sort(batch["fingerprint"].to_numpy())
            ranges, start = np.unique(values >> low_bits, return_index=True)
            filters = [quotient_filter(x, np.ones(len(x), np.int64), low_bits) for x in np.split(values, start[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(ranges), *(pa.array(x, pa.binary()) for x in zip(*filters))],
                                             ["range", "slots", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [filter_entries(*(x.as_py() for x in row), low_bits)
                 for row in zip(table["slots"], table["remainders"], table["counts"])]
        values, counts = filter_entries(*quotient_filter(*map(np.concatenate, zip(*parts)), low_bits), low_bits)
        return pa.table({"fingerprint": (table["range"][0].as_py() << low_bits) | values[counts > 1]})

    return (fingerprints.select("fingerprint").mapInArrow(build, "range long, slots binary, remainders binary, counts binary")
            .groupBy("range").applyInArrow(merge, "fingerprint long"))


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in lowered(batch["text"]):
            n = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, n),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                 .cast(pa.binary())], ["doc_id", "bytes"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (``doc_id, text``): which row of its equals stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equals the row with the largest ``doc_id`` stays, with any that repeat both its id and text.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "exact-dedup")
    documents = documents.select("doc_id", "text")
    rows = stored(documents.mapInArrow(_digests, "doc_id long, text_sha256 string, fingerprint long"), folder, "digests")
    repeated = repeated_fingerprints(rows, rows.count())
    suspects = stored(rows.join(repeated, "fingerprint").select("doc_id").distinct(), folder, "suspects")
    suspects = sent_if_small(suspects)
    # Other texts under the same id, or without one, come along and form groups of one.
    groups = stored(
        documents.join(suspects, documents["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
        .mapInArrow(_lower, "doc_id long, bytes binary").withColumn("text_sha256", F.sha2("bytes", 256))
        .groupBy("text_sha256", "bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .drop("bytes"), folder, "groups")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all stored documents stay when equal texts are dropped."""
    return exact_duplicates(read_table(spark, folder, "documents"))
