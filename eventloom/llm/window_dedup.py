"""Removal of passages that an earlier document already has, by hashes of word windows.

Every window of consecutive words gets a Rabin-Karp hash.  A block of texts
sends each distinct hash once, with the smallest document that has it, to the
task that owns that range of hashes; one bit comes back for each: whether a
document of another block comes earlier.  With that the block marks the
repeated windows of its texts and merges them into maximal intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventloom.llm.blocks import text_blocks
from eventloom.llm.text_arrays import (BLANK, covered, laid_out, pack_ascending, runs_of, unpack_ascending, window_hashes, word_hashes,
                                       word_spans)


class _Windows:
    """The windows of a block of texts in the order of their hashes."""

    def __init__(self, texts: pa.Table, length: int):
        ids = texts["_id"].to_numpy()
        hashes, rows, places, self.first_word, n = [], [], [], np.zeros(len(ids) + 1, dtype=np.int64), 0
        for row, data, offsets in laid_out(texts["text"]):
            starts, ends = word_spans(data)
            first = np.searchsorted(starts, offsets)
            self.first_word[row:row + len(offsets)] = n + first
            h = window_hashes(word_hashes(data, starts, ends), length)
            row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            whole = np.flatnonzero(row_of[:len(h)] == row_of[length - 1:]) if len(h) else np.empty(0, dtype=np.int64)
            hashes.append(h[whole])
            rows.append((row + row_of[whole]).astype(np.int32))
            places.append(n + whole)
            n += len(starts)
        h = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
        order = np.argsort(h)
        h, self.id = h[order], ids[np.concatenate(rows)[order]] if len(order) else np.empty(0, dtype=np.int64)
        self.place = np.concatenate(places)[order] if len(order) else np.empty(0, dtype=np.int64)
        new = np.concatenate([[True], h[1:] != h[:-1]]) if len(h) else np.empty(0, dtype=bool)
        self.group = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        self.hashes = h[heads]
        self.first = np.minimum.reduceat(self.id, heads) if len(heads) else self.id

    def cuts(self, n: int) -> np.ndarray:
        """Where each of ``n`` equal ranges of hashes begins."""
        return np.concatenate([np.searchsorted(self.hashes, np.array([(i << 64) // n for i in range(n)], dtype=np.uint64)), [len(self.hashes)]])


SENT = "_range int, _block int, n int, hashes binary, ids binary, first binary"
BACK = "_block int, _range int, n int, earlier binary"


def _send(length: int, n_ranges: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        w = _Windows(texts, length)
        cuts, rows = w.cuts(n_ranges), []
        for r in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[r], cuts[r + 1]
            ids = np.sort(w.first[a:b])
            ids = ids[np.concatenate([[True], ids[1:] != ids[:-1]])]
            rows.append((r, key[0].as_py(), b - a, pack_ascending(w.hashes[a:b]), ids.tobytes(),
                         np.searchsorted(ids, w.first[a:b]).astype(np.uint16 if len(ids) <= 2**16 else np.uint32).tobytes()))
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types, strict=True)],
                        names=["_range", "_block", "n", "hashes", "ids", "first"])
    return run


def _compare(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
    """For each hash of each block: does another block have it in an earlier document?"""
    sizes, firsts, hashes = sent["n"].to_pylist(), [], []
    for n, packed, ids, first in zip(sizes, sent["hashes"], sent["ids"], sent["first"], strict=True):
        ids = np.frombuffer(ids.as_py(), dtype=np.int64)
        firsts.append(ids[np.frombuffer(first.as_py(), dtype=np.uint16 if len(ids) <= 2**16 else np.uint32)])
        hashes.append(unpack_ascending(packed.as_py(), n))
    h, first = np.concatenate(hashes), np.concatenate(firsts)
    del hashes, firsts
    order = np.argsort(h)
    h = h[order]
    heads = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    least = np.repeat(np.minimum.reduceat(first[order], heads), np.diff(np.append(heads, len(h))))
    earlier = np.empty(len(h), dtype=bool)
    earlier[order] = least < first[order]
    cuts = np.cumsum(sizes)[:-1]
    return pa.table({"_block": sent["_block"], "_range": sent["_range"], "n": sent["n"],
                     "earlier": pa.array([np.packbits(x).tobytes() for x in np.split(earlier, cuts)], pa.binary())})


OUT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"


def _apply(length: int):
    def run(texts: pa.Table, back: pa.Table) -> pa.Table:
        w = _Windows(texts, length)
        answers = back.sort_by("_range")
        earlier = [np.unpackbits(np.frombuffer(x.as_py(), dtype=np.uint8), count=n).astype(bool)
                   for x, n in zip(answers["earlier"], answers["n"].to_pylist(), strict=True)]
        earlier = np.concatenate(earlier) if earlier else np.empty(0, dtype=bool)
        n = int(w.first_word[-1])
        repeated = earlier[w.group] | (w.id > w.first[w.group]) if len(w.group) else np.empty(0, dtype=bool)
        gone = covered(w.place[repeated], length, n)
        kept, spans, owners = [], [], []
        for row, data, offsets in laid_out(texts["text"]):
            starts, ends = word_spans(data)
            here = gone[w.first_word[row]:w.first_word[row + len(offsets) - 1]]
            # each kept word with the blank behind it, which becomes one space
            change = np.zeros(len(data) + 1, dtype=np.int8)
            change[starts[~here]] += 1
            change[ends[~here] + 1] -= 1
            mask = np.cumsum(change[:-1], dtype=np.int8) > 0
            plain = np.where(BLANK[data], np.uint8(0x20), data)[mask].tobytes()
            at = np.concatenate([[0], np.cumsum(mask)])[offsets]
            kept += [plain[a:max(a, b - 1)].decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        words = np.diff(w.first_word)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first_word])
        edge = np.zeros(n + 1, dtype=bool)
        edge[w.first_word] = True
        starts, ends = runs_of(gone)
        # an interval that goes on into the next text is two
        inner = np.flatnonzero(edge[1:n] & gone[1:] & gone[:-1]) + 1 if n > 1 else np.empty(0, dtype=np.int64)
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
        owners = np.searchsorted(w.first_word, starts, side="right") - 1
        base = w.first_word[owners]
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(words) + 1)), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(starts - base, pa.int32()), pa.array(ends - base, pa.int32())], ["start", "end"]))
        return pa.table({"doc_id": texts["doc_id"], "text": pa.array(kept, pa.string()), "n_words": pa.array(words, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "removed": spans})
    return run


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_removed, removed``: the words that stay, joined by one space, and the intervals that go.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller id.  All runs are judged on the input, so the first
    holder of a passage keeps it whole.  ``removed`` has the first word of each
    maximal interval and the one after its last, counted in the document from 0.

    Null and empty texts have no words and give an empty text.  Rows without an
    id come last and, like rows that share an id, don't take words from each
    other.  Only ``doc_id`` and ``text`` are read.  Hashes have 64 bits: a wrong
    match is expected once in some billion windows squared over 2**65.
    """
    blocks, n = text_blocks(docs.select("doc_id", "text"))
    sent = blocks.groupBy("_block").applyInArrow(_send(window, n), SENT)
    back = sent.repartition(n, "_range").groupBy("_range").applyInArrow(_compare, BACK)
    return blocks.groupBy("_block").cogroup(back.groupBy("_block")).applyInArrow(_apply(window), OUT)
