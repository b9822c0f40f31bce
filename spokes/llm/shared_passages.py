"""Passages that stand in more than one place, found by a column-wise suffix order of many texts at once.

All strings of ``size`` bytes are looked at. One that occurs twice has the same anchor in both
places: the place near its start where a hash is least. Strings with one anchor make up a
segment of their text, and segments that agree after their anchors form a collection. Lined up at
the anchors, a collection's texts grow from the right by one byte each per round. The column of new
bytes, in the order of what follows them, is the collection's Burrows-Wheeler transform; sorting by it
gives the next order and the next common prefixes. A string whose prefix in common with a
neighbour reaches ``size`` bytes is repeated. Spark keeps segments and results in written, sorted
tables, which the tasks read in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm import arrow_text as at
from spokes.llm.shared import written

SIZE = 400
REACH = 256  # an anchor lies less than this after the start of its string
ANCHOR_BYTES = 16
PIECE_BYTES = 1 << 20
BATCH_SEGMENTS = 8192
LARGE = 4 * BATCH_SEGMENTS  # segments of one collection that a task orders; larger ones are counted by digest


def segments(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, first, last, shift, context, segment) of the segments of strings with one anchor.

    ``first`` and ``last`` start the segment's strings, counted from the row's start; the anchor is
    ``shift`` bytes after ``first``. ``context`` hashes what all strings of the anchor share, ``segment`` all bytes.
    """
    for begin in range(0, max(len(data) - size + 1, 0), PIECE_BYTES):  # a long text comes in pieces
        part = data[begin : begin + PIECE_BYTES + size + REACH]
        hashed = at.byte_hashes(part)
        places = np.arange(len(part) - ANCHOR_BYTES + 1)
        least = (hashed(places, ANCHOR_BYTES) & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
        width = 1
        while width < REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        starts = np.arange(min(PIECE_BYTES, len(part) - size + 1))
        row = np.searchsorted(offsets, starts + begin, side="right") - 1
        whole = starts + begin + size <= offsets[row + 1]
        starts, row = starts[whole], row[whole]
        if not len(starts):
            continue
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        f, l, a, row = starts[first], starts[last], anchor[first], row[first]
        yield row, f + begin - offsets[row], l + begin - offsets[row], a - f, hashed(a, size - REACH + 1), at.mix(hashed(f, l - f + size), 1) + (a - f).astype(np.uint64)


def repeated_starts(collection: np.ndarray, shift: np.ndarray, ends: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For segments sorted by ``collection``: which of their strings another segment of the collection has too.

    The segments' bytes lie in ``text``, up to ``ends``; the result has a column per start, from the segment's first one.
    """
    n, lengths = len(collection), np.diff(ends)
    rounds = size + int(shift.max())
    column = size - 1 + np.repeat(shift + ends[:-1], lengths) - np.arange(len(text))  # counted from the right
    grown = np.zeros((rounds, n), np.int16)  # 0: the segment has no byte there
    grown[column, np.repeat(np.arange(n), lengths)] = text.astype(np.int16) + 1
    order, common = np.arange(n), np.zeros(n + 1, np.int64)  # common[i]: prefix that i and i - 1 share
    repeated = np.zeros((n, int((lengths - size).max()) + 1), bool)
    base = collection.astype(np.int64) * 257
    for done in range(rounds):
        transform = grown[done][order]
        key = base[order] + transform
        if np.all(key[1:] >= key[:-1]):
            moved = None
            joins = np.zeros(n, bool)
            joins[1:] = key[1:] == key[:-1]
            shared = common[:-1]
        else:
            moved = np.argsort(key, kind="stable")
            key, transform, order = key[moved], transform[moved], order[moved]
            joins = np.zeros(n, bool)
            joins[1:] = key[1:] == key[:-1]
            shared = common[moved]
            apart = np.flatnonzero(joins & (moved != np.append(-1, moved[:-1]) + 1))
            if len(apart):
                shared[apart] = np.minimum.reduceat(common, np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel())[::2]
        common = np.append(np.where(joins & (transform > 0), shared + 1, 0), 0)
        if done >= size - 1:
            start = shift[order] - (done - size + 1)
            hit = (np.maximum(common[:-1], common[1:]) >= size) & (start >= 0) & (start <= lengths[order] - size)
            repeated[order[hit], start[hit]] = True
    return repeated


def as_ranges(flags: np.ndarray) -> pa.Array:
    """Each row's runs of true flags as a list of (start, end), end exclusive."""
    edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    _, end = np.nonzero(edge == -1)
    found = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(at.row_bounds(row, len(flags)).astype(np.int32)), found)


def order_collections(size: int):
    """Repeated strings per segment, for segments (context, segment, shift, bytes) sorted by context; whole collections at a time."""

    def ordered(table: pa.Table) -> pa.RecordBatch:
        context, segment, shift, content = (table.column(i).combine_chunks() for i in range(4))
        _, first = np.unique(context.to_numpy(), return_inverse=True)
        order = np.argsort(first, kind="stable")
        content = content.take(pa.array(order)).cast(pa.large_binary())
        ends = np.frombuffer(content.buffers()[1], np.int64)[: len(order) + 1]
        text = np.frombuffer(content.buffers()[2], np.uint8)[: ends[-1]]
        flags = repeated_starts(first[order], shift.to_numpy()[order].astype(np.int64), ends, text, size)
        return pa.record_batch({"context": context.take(pa.array(order)), "segment": segment.take(pa.array(order)), "starts": as_ranges(flags)})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            context = batch.column(0).to_numpy()
            begin = 0
            while batch.num_rows and begin < len(context):
                # a collection ends where the context changes
                if held and context[begin] != held[-1].column(0)[-1].as_py() and sum(b.num_rows for b in held) >= BATCH_SEGMENTS:
                    yield ordered(pa.Table.from_batches(held))
                    held = []
                changes = np.flatnonzero(context[begin + 1 :] != context[begin:-1]) + begin + 1
                beyond = changes[changes >= begin + BATCH_SEGMENTS]
                end = int(beyond[0]) if len(beyond) else len(context)
                held.append(batch.slice(begin, end - begin))
                begin = end
        if held:
            yield ordered(pa.Table.from_batches(held))

    return rows


def string_digests(size: int):
    """(context, segment, start, digest) of every string of the segments (context, segment, shift, bytes)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in at.slices(batch.column(3)):
                strings = np.diff(offsets) - size + 1
                row = np.repeat(np.arange(len(strings)), strings)
                start = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                digest = at.byte_hashes(data)(offsets[row] + start, size)
                yield pa.record_batch({"context": batch.column(0).take(pa.array(row + first)), "segment": batch.column(1).take(pa.array(row + first)), "start": pa.array(start), "digest": pa.array(digest.view(np.int64))})

    return rows


def text_key() -> Column:
    """What rows of a document are looked up by: repeated rows share it, and their spans."""
    return F.xxhash64("doc_id", "text").alias("key")


def repeated_spans(documents: DataFrame, size: int) -> DataFrame:
    """(key, spans): for texts with repeated strings, where these lie, as unsorted (start, end) in bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in at.slices(batch.column(1)):
                for row, first, last, shift, context, segment in segments(data, offsets, size):
                    yield pa.record_batch({"key": batch.column(0).take(pa.array(row + begin)), "first": pa.array(first), "last": pa.array(last), "shift": pa.array(shift.astype(np.int32)), "context": pa.array(context.view(np.int64)), "segment": pa.array(segment.view(np.int64))})

    found = written(documents.select(text_key(), "text").mapInArrow(cut, "key long, first long, last long, shift int, context long, segment long"), "segments")
    groups = found.groupBy("context").agg(F.count("*").alias("n"), F.min("segment").alias("least"), F.max("segment").alias("most")).where("n > 1")
    groups = written(groups.select("context", (F.col("least") != F.col("most")).alias("mixed")), "contexts")  # by itself, so that a frequent context can be split in the join
    found = written(found.join(groups, "context"), "segments")

    # Equal segments are one text of a collection; a segment that occurs twice is repeated as a whole.
    kinds = found.where("mixed").groupBy("context", "segment").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "shift")).alias("place"))
    kinds = written(kinds.select("context", "segment", "n", "place.*"), "segments")
    crowded = kinds.groupBy("context").count().where(F.col("count") > LARGE).select("context", F.lit(True).alias("crowded"))
    wanted = kinds.join(crowded, "context", "left").groupBy("key").agg(F.collect_list(F.struct("context", "segment", "first", "last", "shift", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(0).cast(pa.large_binary())
            for i in range(batch.num_rows):
                places = batch.column(1)[i].values
                whole = memoryview(text[i].as_buffer())
                at_ = zip(places.field("first").to_numpy(), places.field("last").to_numpy())
                bytes_ = pa.array([whole[first : last + size].tobytes() for first, last in at_], pa.binary())
                yield pa.record_batch([*(places.field(c) for c in ("context", "segment", "shift")), bytes_, places.field("crowded")], names=["context", "segment", "shift", "bytes", "crowded"])

    texts = documents.select(text_key(), "text").join(wanted, "key").select("text", "wanted").mapInArrow(contents, "context long, segment long, shift int, bytes binary, crowded boolean")
    texts = written(texts, "segments")
    columns = ["context", "segment", "shift", "bytes"]
    starts = texts.where("NOT crowded").select(columns).repartition("context").sortWithinPartitions("context").mapInArrow(order_collections(size), "context long, segment long, starts array<struct<start: long, end: long>>")
    digests = texts.where("crowded").select(columns).mapInArrow(string_digests(size), "context long, segment long, start long, digest long")
    again = digests.groupBy("context", "digest").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    one = F.array(F.struct("start", (F.col("start") + 1).alias("end")))
    starts = starts.unionByName(digests.join(again, ["context", "digest"]).select("context", "segment", one.alias("starts")))

    span = lambda start, end: F.struct((F.col("first") + start).alias("start"), (F.col("first") + end - 1 + size).alias("end"))
    whole = kinds.where("n > 1").select("context", "segment", F.lit(True).alias("whole"))
    mixed = found.where("mixed")
    spans = found.where("NOT mixed").select("key", F.struct(F.col("first").alias("start"), (F.col("last") + size).alias("end")).alias("span"))
    spans = spans.union(mixed.join(whole, ["context", "segment"]).select("key", F.struct("first", F.col("last") + size)))
    spans = spans.union(mixed.join(starts.where(F.size("starts") > 0), ["context", "segment"]).select("key", "first", F.explode("starts").alias("s")).select("key", span(F.col("s.start"), F.col("s.end"))))
    return spans.groupBy("key").agg(F.collect_list("span").alias("spans"))


def without_shared_passages(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): every text without the bytes of strings that also start elsewhere.

    A string is ``size`` consecutive bytes of a text in UTF-8; all its occurrences go, also those in
    the same text and those that overlap. ``spans`` lists the removed stretches as (start, end) in bytes
    and ``kept`` the remaining bytes, which may begin or end within a character. NULL texts count
    as empty, and texts shorter than ``size`` stay whole. Repeated rows are different texts with
    the same passages. Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in at.slices(batch.column(1)):
                n = len(offsets) - 1
                spans = batch.column(2).slice(begin, n)
                found, row = spans.flatten(), pc.list_parent_indices(spans).to_numpy()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, offsets[row] + found.field("start").to_numpy(), 1)
                np.add.at(change, offsets[row] + found.field("end").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.ones(len(data) + 1, bool)
                edge[1:-1] = gone[1:] != gone[:-1]
                edge[offsets] = True
                cuts = np.flatnonzero(edge)
                cut = np.flatnonzero(gone[cuts[:-1]]) if len(data) else np.zeros(0, np.int64)
                row = np.searchsorted(offsets, cuts[cut], side="right") - 1
                removed = pa.StructArray.from_arrays([pa.array(cuts[cut] - offsets[row]), pa.array(cuts[cut + 1] - offsets[row])], ["start", "end"])
                lists = pa.ListArray.from_arrays(pa.array(at.row_bounds(row, n).astype(np.int32)), removed)
                ends = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.record_batch({"doc_id": batch.column(0).slice(begin, n), "n_bytes": pa.array(np.diff(offsets)), "spans": lists, "kept": kept.cast(pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text", text_key()).join(repeated_spans(documents, size), "key", "left").select("doc_id", "text", F.coalesce("spans", F.expr("array()")).alias("spans"))
    return found.mapInArrow(rows, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
