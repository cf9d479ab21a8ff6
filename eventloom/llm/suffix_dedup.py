"""Removal of byte strings that an earlier document already has, by a distributed merge sort of suffixes.

Every string of ``length`` bytes is found through one position inside it, its
anchor: the place of the smallest hash among its shorter grams.  Equal strings
have equal anchors, so only one suffix in about a dozen takes part, and of
those only the ones whose first gram occurs in another document, which an
exchange of truncated gram hashes finds out.

Each block of texts sorts its suffixes and sends them front-coded: how much of
the previous one repeats, and the rest.  The task that owns a range of grams
combines the sorted runs in a loser tree whose nodes remember the common prefix
with the last winner, so no known prefix is compared again.  Suffixes that
begin with the same gram come out in a row; there the earliest document of
each string is settled, and the others get a bit for every string that goes.

A passage that very many documents share ends differently in each of them, so
its last grams begin as many different suffixes.  Such suffixes are cut into
their single strings, which go to tasks by a hash of the whole string: no gram
fills one task, and equal strings still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.blocks import text_blocks
from eventloom.llm.text_arrays import BASE, BYTE_VALUES, covered, laid_out, mixed, pack_ascending, powers, runs_of, unpack_ascending, window_hashes

#: Places are told apart by these bits of a hash, within a piece of so many grams.
PLACE, PIECE = np.uint64(2**28 - 1), 2**27
#: A gram with more than MOST different suffixes is spread over tasks; a block with up to FEW of them counts as one.
FEW, MOST = 8, 2000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    done, run = 1, values
    while done * 2 <= width:
        run = np.minimum(run[:-done], run[done:])
        done *= 2
    return np.minimum(run[:len(run) - (width - done)], run[width - done:])


def anchors(grams: np.ndarray, width: int, piece: int = PIECE) -> np.ndarray:
    """The place of the smallest of every ``width`` hashes in a row, the first one of equals.

    Pieces overlap by ``width`` less one, so where a long text is cut makes no difference.
    """
    found = []
    for at in range(0, max(1, len(grams) - width + 1), piece):
        part = grams[at:at + piece + width - 1]
        found.append((sliding_least((part & ~PLACE) | np.arange(len(part), dtype=np.uint64), width) & PLACE).astype(np.int64) + at)
    return np.concatenate(found)


class _Suffixes:
    """The anchored suffixes of a block: for each, the strings from ``first`` to ``last`` that it stands for."""

    FIELDS = {"anchor": np.int64, "first": np.int64, "last": np.int64, "gram": np.uint64, "id": np.int64, "whole": np.uint64}

    def __init__(self, texts: pa.Table, length: int, gram: int):
        ids, parts, chunks, at = texts["_id"].to_numpy(), [], [], 0
        self.length, self.chunks = length, []
        for row, data, offsets in laid_out(texts["text"]):
            self.chunks.append((row, data, offsets, at))
            chunks.append(data)
            if len(data) > length:
                grams = mixed(window_hashes(BYTE_VALUES[data], gram))
                anchor = anchors(grams, length - gram + 1)
                sizes = np.diff(offsets)
                inside = np.arange(len(data)) + length < np.repeat(offsets[1:], sizes)  # the string ends before the line feed behind its text
                inside = inside[:len(anchor)]
                new = inside.copy()
                new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
                first = np.flatnonzero(new)
                end = inside.copy()
                end[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
                last, rest = np.flatnonzero(end), length - gram
                # these three grams cover all bytes of a suffix
                whole = mixed(grams[first] + mixed(grams[first + rest] + mixed(grams[last + rest])))
                # chosen as the least, these hashes are small; mixed again, they fill all ranges evenly
                parts.append((anchor[first] + at, first + at, last + at, mixed(grams[anchor[first]]),
                              ids[row + np.searchsorted(offsets, first, side="right") - 1], whole))
            at += len(data)
        self.data = np.concatenate(chunks) if chunks else np.empty(0, dtype=np.uint8)
        self.anchor, self.first, self.last, self.gram, self.id, self.whole = (
            np.concatenate(c) for c in zip(*parts, strict=True)) if parts else (np.empty(0, dtype=t) for t in self.FIELDS.values())

    def gram_hashes(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct truncated hashes, the place of each suffix among them, and which occur in several documents of the block."""
        h = self.gram >> np.uint64(64 - bits)
        order = np.argsort(h)
        new = np.concatenate([[True], h[order][1:] != h[order][:-1]]) if len(h) else np.empty(0, dtype=bool)
        heads, place = np.flatnonzero(new), np.empty(len(h), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        ids = self.id[order]
        several = np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads) if len(heads) else new
        return h[order][heads], place, several

    def different(self, place: np.ndarray) -> np.ndarray:
        """How many different suffixes each gram begins, 1 for up to FEW; ``place`` as from ``gram_hashes``."""
        some = np.flatnonzero(np.bincount(place)[place] > FEW)
        _, one = np.unique(self.whole[some], return_index=True)
        n = np.bincount(place[some[one]], minlength=int(place.max(initial=-1)) + 1)
        return np.where(n > FEW, n, 1)

    def keep(self, wanted: np.ndarray) -> None:
        for name in self.FIELDS:
            setattr(self, name, getattr(self, name)[wanted])

    def cut(self, hot: np.ndarray) -> None:
        """Make each string of the ``hot`` suffixes a suffix of its own, with the hash of all its bytes for that of its gram."""
        n = np.where(hot, self.last - self.first + 1, 1)
        self.keep(np.repeat(np.arange(len(n)), n))
        self.first = self.first + np.arange(len(self.first)) - np.repeat(np.cumsum(n) - n, n)
        single = np.flatnonzero(np.repeat(hot, n))
        self.last[single] = first = self.first[single]
        hashes = np.zeros(len(first), dtype=np.uint64)
        for i, power in enumerate(powers(BASE, self.length)):
            hashes += BYTE_VALUES[self.data[first + i]] * power
        self.gram[single] = mixed(hashes)

    def contexts(self, n_ranges: int) -> dict[str, np.ndarray]:
        """The distinct suffixes in the order of their range and bytes.

        A suffix is written from its anchor to the end of its last string, then
        backwards from the anchor to the start of its first one.
        """
        right, left = self.last + self.length - self.anchor, self.anchor - self.first
        size, column = right + left, np.arange(2 * self.length)
        owner = ((self.gram >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(">u4")
        rows = np.zeros((len(size), 4 + 2 * self.length + 4), dtype=np.uint8)
        rows[:, :4] = owner.view(np.uint8).reshape(-1, 4)
        for at in range(0, len(size), 20_000):
            part = slice(at, at + 20_000)
            r, s = right[part, None], size[part, None]
            from_ = np.where(column < r, self.anchor[part, None] + column, self.anchor[part, None] - 1 - column + r)
            rows[part, 4:-4] = np.where(column < s, self.data[np.where(column < s, from_, 0)], 0)
        # the lengths end each row, so that no two different suffixes look the same
        rows[:, -4:-2], rows[:, -2:] = size.astype(">u2").view(np.uint8).reshape(-1, 2), right.astype(">u2").view(np.uint8).reshape(-1, 2)
        order = np.argsort(rows.view(f"V{rows.shape[1]}").reshape(-1)) if len(rows) else np.empty(0, dtype=np.int64)
        rows = rows[order]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]) if len(rows) else np.empty(0, dtype=bool)
        heads, place = np.flatnonzero(new), np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        return {"rows": rows[heads, 4:-4], "range": owner[order][heads].astype(np.int64), "size": size[order][heads], "right": right[order][heads],
                "least": np.minimum.reduceat(self.id[order], heads) if len(heads) else self.id, "place": place}


GRAMS, SHARED = "_range int, _block int, n int, hashes binary, many binary", "_block int, _range int, n int, bits binary"


def _sparse(counts: np.ndarray) -> bytes:
    """The places of all counts over 1, then these counts."""
    at = np.flatnonzero(counts > 1)
    return np.concatenate([at, counts[at]]).astype(np.uint32).tobytes()


def _dense(sparse: list[bytes], sizes: list[int]) -> np.ndarray:
    out, start = np.ones(sum(sizes), dtype=np.int64), 0
    for data, n in zip(sparse, sizes, strict=True):
        at, counts = np.frombuffer(data, dtype=np.uint32).reshape(2, -1).astype(np.int64)
        out[start + at] = counts
        start += n
    return out


def _send_grams(length: int, gram: int, bits: int, n_ranges: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        found = _Suffixes(texts, length, gram)
        hashes, place, _ = found.gram_hashes(bits)
        many = found.different(place)
        cuts = np.searchsorted(hashes, np.array([(i << bits) // n_ranges for i in range(n_ranges + 1)], dtype=np.uint64)[:n_ranges]).tolist() + [len(hashes)]
        full = [r for r in range(n_ranges) if cuts[r] < cuts[r + 1]]
        return pa.table({"_range": pa.array(full, pa.int32()), "_block": pa.array([key[0].as_py()] * len(full), pa.int32()),
                         "n": pa.array([cuts[r + 1] - cuts[r] for r in full], pa.int32()),
                         "hashes": pa.array([pack_ascending(hashes[cuts[r]:cuts[r + 1]]) for r in full], pa.binary()),
                         "many": pa.array([_sparse(many[cuts[r]:cuts[r + 1]]) for r in full], pa.binary())})
    return run


def _shared_grams(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
    """Which hashes more than one block has, and how many different suffixes those over MOST begin."""
    sizes = sent["n"].to_pylist()
    h = np.concatenate([unpack_ascending(packed.as_py(), n) for packed, n in zip(sent["hashes"], sizes, strict=True)])
    order = np.argsort(h)
    same, shared = h[order][1:] == h[order][:-1], np.zeros(len(h), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    many = np.empty(len(h), dtype=np.int64)
    many[order] = np.repeat(np.add.reduceat(_dense(sent["many"].to_pylist(), sizes)[order], heads), np.diff(heads, append=len(h)))
    many[many <= MOST] = 1
    return pa.table({"_block": sent["_block"], "_range": sent["_range"], "n": sent["n"],
                     "bits": pa.array([np.packbits(x).tobytes() for x in np.split(shared, np.cumsum(sizes)[:-1])], pa.binary()),
                     "many": pa.array([_sparse(x) for x in np.split(many, np.cumsum(sizes)[:-1])], pa.binary())})


def _in_order(answers: pa.Table, kind: str) -> list[dict]:
    return sorted((a for a in answers.to_pylist() if a["kind"] == kind), key=lambda a: a["_range"])


def _shared_suffixes(texts: pa.Table, answers: pa.Table, length: int, gram: int, bits: int) -> _Suffixes:
    found = _Suffixes(texts, length, gram)
    _, place, several = found.gram_hashes(bits)
    if len(place):
        grams = _in_order(answers, "gram")
        elsewhere = [np.unpackbits(np.frombuffer(a["bits"], dtype=np.uint8), count=a["n"]).astype(bool) for a in grams]
        wanted = (several | np.concatenate(elsewhere))[place]
        found.keep(wanted)
        found.cut(_dense([a["many"] for a in grams], [a["n"] for a in grams])[place[wanted]] > MOST)
    return found


RUNS = "_range int, _block int, n int, common binary, size binary, right binary, tails binary, ids binary, least binary"


def _send_runs(length: int, gram: int, bits: int, n_ranges: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        c = _shared_suffixes(texts, answers, length, gram, bits).contexts(n_ranges)
        out, cuts = [], np.searchsorted(c["range"], np.arange(n_ranges + 1))
        for r in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[r], cuts[r + 1])
            rows, size = c["rows"][part], c["size"][part]
            differs = rows[1:] != rows[:-1]
            common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
            common = np.concatenate([[0], np.minimum(common, np.minimum(size[1:], size[:-1]))])
            column = np.arange(rows.shape[1])
            tails = rows[(column >= common[:, None]) & (column < size[:, None])]
            ids = np.sort(c["least"][part])
            ids = ids[np.concatenate([[True], ids[1:] != ids[:-1]])]
            out.append((r, texts["_block"][0].as_py(), len(size), *(x.astype(np.uint16).tobytes() for x in (common, size, c["right"][part])),
                        tails.tobytes(), ids.tobytes(), np.searchsorted(ids, c["least"][part]).astype(np.uint32).tobytes()))
        types = [pa.int32()] * 3 + [pa.binary()] * 6
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [[]] * 9, types, strict=True)],
                        names=["_range", "_block", "n", "common", "size", "right", "tails", "ids", "least"])
    return run


def front_decoded(common: list[int], size: list[int], tails: bytes) -> list[bytes]:
    out, last, at = [], b"", 0
    for c, s in zip(common, size, strict=True):
        last = last[:c] + tails[at:at + s - c]
        at += s - c
        out.append(last)
    return out


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (strings, common prefix with the one before): run, place in it, common prefix with the last result.

    A node of the loser tree keeps the run that lost there and what it has in
    common with the winner.  All losers on the way up were beaten by the last
    result, so the one with more in common with it is smaller; only equal
    numbers need a look at the bytes, from that number on.
    """
    k = 1 << max(0, len(runs) - 1).bit_length()
    strings = [r[0] for r in runs] + [[]] * (k - len(runs))
    commons = [r[1] for r in runs] + [[]] * (k - len(runs))
    place, head = [0] * k, [s[0] if s else None for s in strings]
    lost, lost_common = [0] * k, [-1] * k

    def settle(node: int, run: int, common: int, other: int, other_common: int) -> tuple[int, int]:
        """The winner of two; the loser stays at the node."""
        if other_common == common and common >= 0:
            a, b = head[run], head[other]
            if a == b:
                other_common = len(a)
            else:
                n, end = common, min(len(a), len(b))
                while n < end and a[n] == b[n]:
                    n += 1
                if b < a:
                    run, other = other, run
                other_common = n
        elif other_common > common:
            run, common, other, other_common = other, other_common, run, common
        lost[node], lost_common[node] = other, other_common
        return run, common

    won = [(0, 0)] * k + [(r, 0 if head[r] is not None else -1) for r in range(k)]
    for node in range(k - 1, 0, -1):
        won[node] = settle(node, *won[2 * node], *won[2 * node + 1])
    run, common = won[1]
    while common >= 0:
        at = place[run]
        yield run, at, common
        place[run] = at = at + 1
        if at < len(strings[run]):
            head[run], common = strings[run][at], commons[run][at]
        else:
            head[run], common = None, -1
        node = (run + k) >> 1
        while node:
            if lost_common[node] >= common:
                run, common = settle(node, run, common, lost[node], lost_common[node])
            node >>= 1


def _settle_gram(group: list[tuple[int, int, bytes, int, int]], length: int, masks: list[np.ndarray]) -> None:
    """Mark the strings that an earlier document has, for suffixes ``(run, place, bytes, right, id)`` that begin with one gram."""
    least: dict[tuple[bytes, int], int] = {}
    for _, _, text, right, id_ in group:
        least[text, right] = min(id_, least.get((text, right), id_))
    own = dict.fromkeys(least, 0)
    if len(least) > 1:
        first: dict[bytes, int] = {}
        strings = {}
        for (text, right), id_ in least.items():
            whole = text[right:][::-1] + text[:right]
            strings[text, right] = found = [whole[j:j + length] for j in range(len(whole) - length + 1)]
            for s in found:
                if first.get(s, id_) >= id_:
                    first[s] = id_
        for key, found in strings.items():
            own[key] = sum(1 << j for j, s in enumerate(found) if first[s] < least[key])
    for run, at, text, right, id_ in group:
        masks[run][at] = own[text, right] if id_ == least[text, right] else (1 << (len(text) - length + 1)) - 1


def _merge(length: int, gram: int):
    def run(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        runs, rights, ids, masks = [], [], [], []
        for row in sent.to_pylist():
            common, size, right = (np.frombuffer(row[c], dtype=np.uint16).tolist() for c in ("common", "size", "right"))
            runs.append((front_decoded(common, size, row["tails"]), common))
            rights.append(right)
            ids.append(np.frombuffer(row["ids"], dtype=np.int64)[np.frombuffer(row["least"], dtype=np.uint32)].tolist())
            masks.append(np.zeros(row["n"], dtype=np.uint64))
        group: list = []
        for r, at, common in merged(runs):
            if common < gram and group:
                if len(group) > 1:
                    _settle_gram(group, length, masks)
                group = []
            group.append((r, at, runs[r][0][at], rights[r][at], ids[r][at]))
        if len(group) > 1:
            _settle_gram(group, length, masks)
        return pa.table({"_block": sent["_block"], "_range": sent["_range"], "n": sent["n"], "bits": pa.array([m.tobytes() for m in masks], pa.binary())})
    return run


OUT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _apply(length: int, gram: int, bits: int, n_ranges: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = _shared_suffixes(texts, answers, length, gram, bits)
        c = found.contexts(n_ranges)
        gone = np.zeros(len(found.data), dtype=bool)
        if len(found.first):
            mask = np.concatenate([np.frombuffer(a["bits"], dtype=np.uint64) for a in _in_order(answers, "suffix")])[c["place"]]
            whole = (np.uint64(1) << (found.last - found.first + 1).astype(np.uint64)) - np.uint64(1)
            mask = np.where(found.id > c["least"][c["place"]], whole, mask)
            some = np.flatnonzero(mask)
            which, bit = np.nonzero(np.unpackbits(mask[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            gone = covered(found.first[some][which] + bit, length, len(found.data))
        kept, removed, spans = [], [], []
        for _, data, offsets, at in found.chunks:
            here = gone[at:at + len(data)]
            stay, ends = data[~here].tobytes(), np.concatenate([[0], np.cumsum(~here)])[offsets].tolist()
            kept += [stay[a:b - 1] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            removed.append(np.diff(np.concatenate([[0], np.cumsum(here)])[offsets]))
            spans.append(np.diff(np.searchsorted(runs_of(here)[0], offsets)))
        sizes = [np.diff(offsets) - 1 for _, _, offsets, _ in found.chunks]
        return pa.table({"doc_id": texts["doc_id"], "kept": pa.array(kept, pa.binary()),
                         **{name: pa.array(np.concatenate(x) if x else [], pa.int64()) for name, x in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", spans))}})
    return run


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: the bytes that stay, and how many go in how many maximal runs.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes (8
    to 64) that also occurs in a document with a smaller id.  All strings are judged
    on the input, so the first holder keeps them.  ``kept`` is binary, as a cut
    can fall inside a character.

    Null and empty texts have no bytes.  Rows without an id come last and, like
    rows that share an id, don't take strings from each other.  Strings are
    compared byte by byte, so no hash decides what goes.  Only ``doc_id`` and
    ``text`` are read.
    """
    if not 8 <= length <= 64:
        raise ValueError("length must be from 8 to 64")
    gram = length // 2 + 1
    blocks, n = text_blocks(docs.select("doc_id", "text"))
    bits = min(64, n.bit_length() + 29)  # hashes for a thousand times the grams that there are
    shared = (blocks.groupBy("_block").applyInArrow(_send_grams(length, gram, bits, n), GRAMS)
              .repartition(n, "_range").groupBy("_range").applyInArrow(_shared_grams, f"{SHARED}, many binary").withColumn("kind", F.lit("gram")))
    runs = blocks.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(_send_runs(length, gram, bits, n), RUNS)
    masks = runs.repartition(n, "_range").groupBy("_range").applyInArrow(_merge(length, gram), SHARED).withColumn("kind", F.lit("suffix"))
    return (blocks.groupBy("_block").cogroup(shared.unionByName(masks, allowMissingColumns=True).groupBy("_block"))
            .applyInArrow(_apply(length, gram, bits, n), OUT))
