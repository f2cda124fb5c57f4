"""Remove every byte of a passage that already occurs earlier in the corpus.

Strings of ``LENGTH`` bytes that occur twice are found by building the
Burrows-Wheeler order of many documents column by column: each round puts one
more symbol in front of every document's suffix, and updates their order and
the common prefixes of neighbours from those of the round before.  A round
reads one column and writes one, in a file.

Spark first brings together what can be equal.  Every string has one anchor,
the piece of ``GRAM`` bytes in it with the least hash, so equal strings have the
same anchor at the same place.  Anchors that occur once in the corpus are
dropped.  The text around the others goes to the task of its anchor, lined up
so that equal strings begin in the same column.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.blocks import BLOCK_BYTES, answered, corpus_totals, in_blocks
from wattframe.llm.byte_hashes import BASE, EXACT, PIECE, mixed, texts_of

LENGTH, REACH = 100, 64  # REACH places where an anchor can begin in a string; a power of two
GRAM = LENGTH - REACH + 1
WIDTH = LENGTH + REACH - 1  # columns around an anchor; it begins in column REACH - 1
PLACE = np.uint64((1 << 22) - 1)  # low bits that hold a place in a piece of text

STRETCHES = "bucket int, block int, doc binary, row binary, left binary, first binary, last binary, columns binary"
COVERS = "block int, row binary, start binary, stop binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every place on, by doubling."""
    power, width, grams, out, done = BASE, 1, EXACT[data], None, 0
    while True:
        if GRAM & width:
            out = grams if out is None else out[: len(grams) - done] * np.uint64(power) + grams[done:] if len(grams) > done else grams[:0]
            done += width
        if 2 * width > GRAM:
            return mixed(out)
        grams = grams[:-width] * np.uint64(power) + grams[width:]
        power, width = power * power % (1 << 64), 2 * width


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: its hash and place, the first and last string, the text's number.

    A string lies in one text.  Long runs of bytes are looked at in pieces that
    overlap by a string, which may cut a run in two but loses no string.
    """
    out: dict[str, list[np.ndarray]] = {k: [] for k in ("hash", "anchor", "first", "last", "text")}
    text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for start in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        piece = data[start : start + PIECE + LENGTH - 1]
        hashes = gram_hashes(piece)
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        step = 1
        while step < REACH:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        text = text_of[start : start + len(least)]
        inside = start + np.arange(len(least)) + LENGTH <= offsets[text + 1]
        same = inside[1:] & inside[:-1] & (least[1:] == least[:-1]) & (text[1:] == text[:-1])
        first, last = np.flatnonzero(inside & ~np.append(False, same)), np.flatnonzero(inside & ~np.append(same, False))
        anchor = (least[first] & PLACE).astype(np.int64)
        for name, values in (("hash", hashes[anchor]), ("anchor", anchor + start), ("first", first + start), ("last", last + start), ("text", text[first])):
            out[name].append(values)
    return {k: np.concatenate(v) if v else np.empty(0, np.uint64 if k == "hash" else np.int64) for k, v in out.items()}


def distinct_anchors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(anchored_runs(*texts_of(rows["body"]))["hash"], return_counts=True)


def in_order(rows: pa.Table) -> pa.Table:
    """A block's rows as they are numbered: by key, and by text where a key comes again."""
    return rows.sort_by([("doc", "ascending"), ("body", "ascending")])


def binary(values: np.ndarray) -> bytes:
    return values.astype(np.int64).tobytes()


def stretches(rows: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """The text around every anchor that the corpus holds twice, a row a bucket.

    Of equal stretches within the block only the earliest is sent with its
    text.  All strings of the others are known to be repeats; they go without
    text, and not to the task of their anchor, which a passage that is
    everywhere would overload.
    """
    rows = in_order(rows)
    data, offsets = texts_of(rows["body"])
    runs = anchored_runs(data, offsets)
    keys = np.unique(runs["hash"])
    runs = {k: v[answered(answers)[np.searchsorted(keys, runs["hash"])] > 1] for k, v in runs.items()} if len(keys) else runs
    docs, block = rows["doc"].to_numpy()[runs["text"]], rows["block"][0].as_py()
    left = runs["anchor"] - (REACH - 1)
    first, last, start = (runs["first"] - left).astype(np.uint8), (runs["last"] - left).astype(np.uint8), offsets[runs["text"]]
    around = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(WIDTH, np.uint8)])
    place = np.arange(WIDTH, dtype=np.uint8)
    columns = np.lib.stride_tricks.sliding_window_view(around, WIDTH)[left + REACH]
    columns *= (place >= first[:, None]) & (place < last[:, None] + np.uint8(LENGTH))
    key = np.concatenate([columns, first[:, None], last[:, None]], axis=1)
    _, earliest = np.unique(np.ascontiguousarray(key).view(f"V{WIDTH + 2}").ravel(), return_index=True)
    sent = np.zeros(len(docs), bool)
    sent[earliest] = True
    bucket = np.where(sent, (runs["hash"] % np.uint64(buckets)).astype(np.int64), block % buckets)
    out = []
    for b in np.unique(bucket):
        for text in (True, False):
            own = (bucket == b) & (sent == text)
            if own.any():
                out.append((int(b), block, binary(docs[own]), binary(runs["text"][own]), binary(left[own] - start[own]), binary(first[own]), binary(last[own]), columns[own].tobytes() if text else None))
    names = [f.split()[0] for f in STRETCHES.split(", ")]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
    return pa.table({n: pa.array([r[i] for r in out], kinds[i]) for i, n in enumerate(names)})


def repeated_strings(columns: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which strings (a row a document, REACH columns) also stand in an earlier row at the same column.

    ``columns`` has a row a document; its strings begin in the columns from
    ``first`` to ``last``.  ``order`` holds the documents by their suffix from
    the current column on, ``common`` how many bytes each shares with the one
    before it.
    """
    n = len(columns)
    repeated = np.zeros((n, REACH), bool)
    order, common = np.arange(n), np.zeros(n, np.int64)
    with tempfile.TemporaryFile() as file:  # gone when the task ends, and made again if it runs again
        np.ascontiguousarray(columns[:, ::-1].T).tofile(file)
        file.seek(0)
        for column in range(WIDTH - 1, -1, -1):
            symbols = np.frombuffer(file.read(n), np.uint8)[order]
            move = np.argsort(symbols, kind="stable")
            # between two that become neighbours, the least common prefix since the upper one was passed
            bounds = np.empty(2 * n, np.int64)
            bounds[0::2], bounds[1::2] = np.append(0, move[:-1] + 1), move + 1
            lows = np.minimum.reduceat(np.append(common, 0), np.minimum(bounds, n))[0::2]
            equal = np.append(False, symbols[move][1:] == symbols[move][:-1])
            common, order = np.where(equal, lows + 1, 0), order[move]
            if column < REACH:
                groups = np.cumsum(common < LENGTH) - 1
                valid = (first[order] <= column) & (column <= last[order])
                earliest = np.full(groups[-1] + 1, n)
                np.minimum.at(earliest, groups[valid], order[valid])
                repeated[order[valid], column] = earliest[groups[valid]] < order[valid]
    return repeated


def covers(rows: pa.Table) -> pa.Table:
    """The parts of texts that one bucket shows to be repeats, a row a block."""
    parts = rows.to_pydict()
    found = []
    for with_text in (True, False):
        own = [i for i, columns in enumerate(parts["columns"]) if (columns is not None) == with_text]
        if not own:
            continue
        doc, number, left, first, last = (np.concatenate([np.frombuffer(parts[n][i], np.int64) for i in own]) for n in ("doc", "row", "left", "first", "last"))
        block = np.repeat([parts["block"][i] for i in own], [len(parts["doc"][i]) // 8 for i in own])
        if not with_text:
            found.append((block, number, left + first, left + last + LENGTH))
            continue
        columns = np.concatenate([np.frombuffer(parts["columns"][i], np.uint8).reshape(-1, WIDTH) for i in own])
        order = np.lexsort((left, number, doc))
        stretch, column = np.nonzero(repeated_strings(columns[order], first[order], last[order]))
        breaks = (stretch[1:] != stretch[:-1]) | (column[1:] != column[:-1] + 1)
        begins, ends = np.append(True, breaks)[: len(stretch)], np.append(breaks, True)[: len(stretch)]
        of = order[stretch[begins]]
        found.append((block[of], number[of], left[of] + column[begins], left[of] + column[ends] + LENGTH))
    block, number, start, stop = (np.concatenate(x) for x in zip(*found))
    out = [(int(b), *(binary(x[block == b]) for x in (number, start, stop))) for b in np.unique(block)]
    return pa.table({n: pa.array([r[i] for r in out], pa.binary() if i else pa.int32()) for i, n in enumerate(("block", "row", "start", "stop"))})


def without_covers(rows: pa.Table, found: pa.Table) -> pa.Table:
    """Each text's bytes that no repeat covers, and the runs that were removed."""
    rows = in_order(rows)
    data, offsets = texts_of(rows["body"])
    number, start, stop = (np.concatenate([np.frombuffer(x, np.int64) for x in found[n].to_pylist()] or [np.empty(0, np.int64)]) for n in ("row", "start", "stop"))
    begin = offsets[number]
    depth = np.bincount(begin + start, minlength=len(data) + 1) - np.bincount(begin + stop, minlength=len(data) + 1)
    removed = np.cumsum(depth)[:-1] > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(removed & (~np.append(False, removed[:-1]) | edge[:-1]))
    last = np.flatnonzero(removed & (~np.append(removed[1:], False) | edge[1:])) + 1
    text = np.searchsorted(offsets, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - offsets[text]), pa.array(last - offsets[text])], ["start", "end"])
    counts = np.append(0, np.cumsum(np.bincount(text, minlength=len(rows))))
    kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.table({"doc": rows["doc"], "n_bytes": np.diff(offsets), "removed": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: ``key``, n_bytes, removed (array of start and end in bytes) and kept (the bytes left).

    A byte goes if a string of 100 bytes that covers it also starts earlier: in
    a document with a smaller key, or before it in the same one.  Strings are
    judged on the whole input, not on what is left, and never cross documents.
    Null counts as empty; texts under 100 bytes stay whole.  ``key`` is an
    integer; where it comes again, the alphabetically later text is the later
    one.  Rows without a key are left out.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("body")).where("doc is not null")
    blocks, number = in_blocks(rows, "doc", "body", block_bytes)
    buckets = 2 * number

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return stretches(rows, answers, buckets)

    answers = corpus_totals(blocks, distinct_anchors, buckets)
    sent = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(send, STRETCHES)
    found = sent.groupBy("bucket").applyInArrow(covers, COVERS)
    kept = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        without_covers, "doc bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return kept.withColumnRenamed("doc", key)
