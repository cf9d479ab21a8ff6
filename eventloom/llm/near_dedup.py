"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its word shingles, and its sketch the smallest hashes
of that set.  Inverted lists over the retained values bring documents together.
A list for a single value would join all texts with a common phrase, so a list
stands for four values that follow each other in the sketch: similar sets
agree on most of their smallest values and so on many such runs, others on
hardly any.  The texts of lists that have the same best connected member then
meet in one task.  There similarity is estimated from the sketch of the union
and confirmed on the full sets, and only links that join groups are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.graph import connected_components
from eventloom.llm.common import id_order
from eventloom.llm.text_arrays import BASE, laid_out, mixed, window_hashes, word_hashes, word_spans
from eventloom.session import reliable_checkpoint

#: Values in a sketch, and about how many runs of them have a list.  In simulations with sets at a
#: similarity of just 0.8 these numbers miss none of some 100,000 pairs.
SKETCH, LISTS = 128, 48
TASK_SHINGLES = 2_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(texts: pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z in lower case.  A shorter text is one run."""
    for _, data, offsets in laid_out(texts):
        data = LOWER[data]
        starts, ends = word_spans(data)
        hashes = word_hashes(data, starts, ends)
        runs, first = mixed(window_hashes(hashes, words)), np.searchsorted(starts, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                found = np.sort(runs[a:b - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield mixed(window_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else runs[:0]


def list_keys(found: np.ndarray) -> np.ndarray:
    """The inverted lists that a set is in."""
    sketch, n = found[:SKETCH], len(found)
    keys = mixed(window_hashes(sketch, 4))
    if n > LISTS:
        # a share of all keys that the keys themselves choose, so similar sets choose alike
        keys = keys[keys < np.uint64(int(LISTS / min(n, SKETCH) * (2**64 - 1)))]
    if n < 20:  # differences can break up all runs of four in sets below 16, and their partners have up to a quarter more
        keys = np.concatenate([keys, mixed(window_hashes(sketch, 2) + np.uint64(2))])
    return keys


def class_of(found: np.ndarray) -> int:
    """A hash of the whole set; texts with the same one are one class."""
    total = mixed(found * np.uint64(BASE)).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(mixed(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                nodes.append(class_of(found))
                keys.append(list_keys(found).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else [], pa.int64()))], ["doc_id", "_id", "n_shingles", "_node", "_keys"])
    return run


def linking_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect everything that similar pairs connect.

    Each set outside the group of the first one is compared with all sets that
    are not yet in its own group, so no two groups stay apart unchecked.
    """
    size, flat = np.array([len(s) for s in sets]), np.concatenate(sets)
    values = np.sort(flat)
    values = values[np.concatenate([[True], values[1:] != values[:-1]])]
    codes, starts = np.searchsorted(values, flat), np.cumsum(size) - size
    small = np.arange(len(flat)) - np.repeat(starts, size) < SKETCH
    sketch, sketch_starts = codes[small], np.cumsum(np.minimum(size, SKETCH)) - np.minimum(size, SKETCH)
    last = np.where(size > SKETCH, sketch[sketch_starts + np.minimum(size, SKETCH) - 1], len(values))
    least = percent / 100 - 7 * 0.5 / SKETCH**0.5  # seven standard deviations of the estimate below the limit
    group, pairs, has = np.arange(len(sets)), [], np.zeros(len(values), dtype=bool)
    for x in range(len(sets)):
        open_ = group != group[x]
        if (x and group[x] == group[0]) or not open_.any():
            continue
        own = codes[starts[x]:starts[x] + size[x]]
        has[own] = True
        # both sketches are complete up to the smaller of their last values
        below = sketch <= last[x]
        shared, theirs = np.add.reduceat(has[sketch] & below, sketch_starts, dtype=np.int64), np.add.reduceat(below, sketch_starts, dtype=np.int64)
        ours = np.searchsorted(own, np.minimum(last, last[x]), side="right")
        open_ &= shared >= least * (ours + theirs - shared)
        if open_.any():
            both = np.add.reduceat(has[codes], starts, dtype=np.int64)
            for y in np.flatnonzero(open_ & (100 * both >= percent * (size + size[x] - both))):
                if group[y] != group[x]:
                    pairs.append((x, int(y)))
                    group[group == group[y]] = group[x]
        has[own] = False
    return pairs


def _links(words: int, percent: int):
    def run(texts: pa.Table) -> pa.Table:
        sets = {}
        for node, found in zip(texts["_node"].to_pylist(), shingle_sets(texts["text"], words), strict=True):
            if class_of(found) == node:  # rows that share an id can have other texts
                sets[node] = found
        nodes = sorted(sets, key=lambda node: (node != texts["_hub"][0].as_py(), node))
        pairs = linking_pairs([sets[node] for node in nodes], percent) if len(nodes) > 1 else []
        return pa.table({"a": pa.array([nodes[x] for x, _ in pairs], pa.int64()), "b": pa.array([nodes[y] for _, y in pairs], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the group of near copies of each document.

    Two documents are linked if their sets of shingles share at least ``percent``
    (80 or more) percent of their union; a group is what links connect.
    ``component_id`` is the smallest id of the group, and ``kept`` marks its holder.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Texts with the same set are one class from the start, so thousands of copies
    cost no more than one text.  Rows without an id come after all others and
    keep a null ``component_id`` if the group has no id at all; rows that share
    an id are compared by their own texts.  Only ``doc_id`` and ``text`` are read.
    """
    if percent < 80:
        raise ValueError("the inverted lists are made for similarities of 0.8 and above")
    rows = docs.select("doc_id", id_order(F.col("doc_id")).alias("_id"), "text")
    summaries = reliable_checkpoint(rows.mapInArrow(
        _summaries(shingle_words), "doc_id long, _id long, n_shingles long, _node long, _keys array<long>"))
    classes = reliable_checkpoint(summaries.filter("n_shingles > 0").groupBy("_node").agg(F.min("_id").alias("_first"), F.first("n_shingles").alias("_n")))

    first_rows = summaries.join(classes.select("_node", F.col("_first").alias("_id")), ["_node", "_id"], "left_semi")
    keys = first_rows.select("_node", F.explode("_keys").alias("_key"))
    lists = keys.groupBy("_key").agg(F.min("_node").alias("_least"), F.max("_node").alias("_most"), F.count("*").alias("_size")).filter("_least < _most")
    members = reliable_checkpoint(keys.join(lists.select("_key", "_size"), "_key"))
    # The best connected member of a list most often is the original of its copies.
    weight = members.groupBy("_node").agg(F.sum("_size").alias("_weight"))
    hubs = members.join(weight, "_node").groupBy("_key").agg(F.max(F.struct("_weight", "_node")).alias("_hub")).select("_key", "_hub._node")
    met = reliable_checkpoint(members.select("_key", "_node").join(hubs.withColumnRenamed("_node", "_hub"), "_key").select("_hub", "_node").distinct()
                              .join(classes, "_node"))
    # What is too much for one task is cut into parts, and every two parts meet in a task of their own.
    parts = met.groupBy("_hub").agg(F.ceil(F.sum("_n") / TASK_SHINGLES).cast("int").alias("_parts"))
    dealt = (met.join(parts, "_hub").withColumn("_i", F.pmod(F.hash("_node"), F.col("_parts")))
             .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .select("_hub", F.least("_i", "_j").alias("_i"), F.greatest("_i", "_j").alias("_j"), "_node", F.col("_first").alias("_id")))
    links = (dealt.join(rows.select("_id", "text"), "_id").select("_hub", "_i", "_j", "_node", "text")
             .groupBy("_hub", "_i", "_j").applyInArrow(_links(shingle_words, percent), "a long, b long"))
    roots = connected_components(links)

    groups = classes.join(roots, F.col("_node") == F.col("node"), "left").select("_node", "_first", F.coalesce("root", "_node").alias("_root"))
    least = groups.groupBy("_root").agg(F.min("_first").alias("_component"))
    components = groups.join(least, "_root").select("_node", "_component")
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("_id"))
    return (summaries.drop("_keys").join(components, "_node", "left").withColumn("_component", component)
            .select("doc_id", "n_shingles", F.when(F.col("_component") != 2**63 - 1, F.col("_component")).alias("component_id"),
                    (F.col("_id") == F.col("_component")).alias("kept")))

