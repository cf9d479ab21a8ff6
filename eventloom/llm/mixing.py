"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot i looks up the
point frac(i * golden ratio) among the cumulated targets of the sources; these
points fill the interval evenly, so every stretch of the schedule, not just
the whole, has each source close to its share.  The n-th slot of a source takes
the n-th block of that source's shuffled words, beginning again at the end.
What a source has left when its slots are full is spread over the schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.common import running_total, word_count
from eventloom.session import reliable_checkpoint

GOLDEN = 0.6180339887498949
BINS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """``_source, source_size, target``: what each source gives to a mix of as many words as there are.

    Weights repeat over the sources in the order of their names, null last.  A
    target ends at ``max_repeat`` times the source's words; the excess goes to
    the others by weight.  In the order of cap over weight, the level to which
    all others are filled is the largest quotient of rest and remaining weights.
    """
    by_name, by_cap = Window.orderBy(F.col("_source").asc_nulls_last()), Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * max_repeat)
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("_source", "place", "source_size", "cap", "target"))


def slot_schedule(targets: DataFrame, n_slots: int) -> DataFrame:
    """``slot, place, turn``: the source (by its place) that fills each slot, and the how manieth slot of it this is."""
    order = Window.orderBy("place")
    total = F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1.0))
    spans = (targets.select("place", (F.sum("target").over(order) / total).alias("high"),
                            ((F.sum("target").over(order) - F.col("target")) / total).alias("low"))
             .filter(F.col("high") > F.col("low"))
             .withColumn("_bin", F.explode(F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS)))))
    points = (targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("_point"))
              .withColumn("_bin", F.floor(F.col("_point") * BINS)))
    inside = (F.col("_point") >= F.col("low")) & (F.col("_point") < F.col("high"))
    slots = points.join(spans, "_bin").filter(inside).select(
        "slot", "place", F.lit(1).cast("long").alias("_one"),
        F.call_function("shiftleft", F.col("slot"), F.lit(64 - max(1, n_slots.bit_length()))).alias("_order"))
    return running_total(reliable_checkpoint(slots), "place", "_order", "_one", "turn").select("slot", "place", "turn")


def _shuffled(docs: DataFrame, weights: tuple[int, ...], max_repeat: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, size, place, _start``: where each document's words begin in its shuffled source; and the targets of the sources."""
    rows = reliable_checkpoint(docs.select("doc_id", F.col("source").alias("_source"), word_count(F.col("text")).alias("size"))
                               .withColumn("_order", F.xxhash64("doc_id", "size")))
    targets = reliable_checkpoint(source_targets(rows, weights, max_repeat))
    named = targets.select(F.col("_source").alias("_of"), "place", "source_size", "target")
    placed = running_total(rows, "_source", "_order", "size", "_start").join(named, F.col("_source").eqNullSafe(F.col("_of")))
    return placed.select("doc_id", "size", "place", "source_size", "target", "_start", "_order"), targets


def scheduled_blocks(targets: DataFrame, slot_words: int, n_slots: int) -> DataFrame:
    """``place, turn, slot, upto``: the slot of each block of a source's shuffled words, and the word with which its last block ends.

    The n-th slot of a source takes its n-th block.  Blocks have ``slot_words``
    words; the last one is shorter, so that the source gives its target to the
    word.  Rounding can leave a source a few blocks more than slots; these are
    spread over the schedule by the same sequence of points.
    """
    upto = F.round("target").cast("long")  # the cap is a whole number, so this is never above it
    blocks = (targets.select(F.col("place").alias("_place"), upto.alias("upto")).filter("upto > 0")
              .withColumn("_turn", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("upto") - 1) / slot_words)))))
    left_over = F.floor((F.col("_place") + F.col("_turn") + 0.5) * GOLDEN % 1 * n_slots)
    return (blocks.join(slot_schedule(targets, n_slots), (F.col("_place") == F.col("place")) & (F.col("_turn") == F.col("turn")), "left")
            .select(F.col("_place").alias("place"), F.col("_turn").alias("turn"), F.coalesce("slot", left_over).alias("slot"), "upto"))


def _mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3,
           min_slot: int = 16, max_slot: int = 4096, slots: int = 2**20) -> tuple[DataFrame, int]:
    """One row per document with ``taken``, the words of it in scheduled blocks, and ``slots``, where each copy begins; and the number of slots."""
    rows, targets = _shuffled(docs, weights, max_repeat)
    rows = reliable_checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slot_words = min(max_slot, max(min_slot, total // slots))
    n_slots = max(1, round(total / slot_words))
    blocks = scheduled_blocks(targets, slot_words, n_slots)
    # A source is read again and again; each pass meets the blocks that its documents reach into.
    begin = F.col("_copy") * F.col("source_size") + F.col("_start")
    passes = (rows.filter("size > 0").select("_row", "size", "source_size", "_start", F.col("place").alias("_place"), F.explode(F.sequence(F.lit(0), F.lit(max_repeat - 1))).alias("_copy"))
              .select("_row", "_place", "_copy", begin.alias("_from"), (begin + F.col("size")).alias("_to"))
              .withColumn("_turn", F.explode(F.sequence(F.floor(F.col("_from") / slot_words), F.floor((F.col("_to") - 1) / slot_words)))))
    inside = (F.least("_to", (F.col("_turn") + 1) * slot_words, "upto") - F.greatest("_from", F.col("_turn") * slot_words))
    met = (passes.join(blocks, (F.col("_place") == F.col("place")) & (F.col("_turn") == F.col("turn"))).select("_row", "_copy", "_turn", "slot", inside.alias("words"))
           .filter("words > 0").groupBy("_row", "_copy").agg(F.sum("words").alias("words"), F.min_by("slot", "_turn").alias("slot"))
           .groupBy("_row").agg(F.sum("words").alias("taken"), F.transform(F.sort_array(F.collect_list(F.struct("_copy", "slot"))), lambda c: c["slot"]).alias("slots")))
    return rows.join(met, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))), n_slots


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, first_slot``.

    ``taken`` are the words of the document that lie in scheduled blocks, and
    ``first_slot`` is the slot in which the first of them come (null if none do).
    A document is taken ``taken / size`` times; the one in which the last block
    of its source ends, in part.  None is taken more than ``max_repeat`` times.
    Each source gives its target to the word, however small it is next to the
    corpus.  Null texts and texts without words have size 0 and are taken 0 words.
    Rows without a source form one of their own.  Repeated rows count each.  The
    order in a source hangs on a hash of id and size alone, so reruns agree.
    ``weights`` repeat over the sources; a slot has the words of the corpus over
    ``slots``, within ``min_slot`` and ``max_slot``.
    """
    return _mixed(docs, **options)[0].select("doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each as often as it is taken, part of a time rounded; ones without words stay once.

    ``mix_slot`` is the slot of the schedule in which that copy begins; read in
    this order, every stretch has each source close to its share.  Rows that
    share an id are taken equally often.  All other columns stay as they are; one
    named ``mix_slot`` is replaced.  Options are those of ``mix_sources``.
    """
    mixed, n_slots = _mixed(docs, **options)
    share = F.when(F.sum("size") == 0, F.lit(1.0)).otherwise(F.sum("taken") / F.sum("size"))
    times = mixed.groupBy(F.col("doc_id").alias("_id")).agg(
        F.round(share).cast("int").alias("_times"), F.max_by("slots", F.struct(F.size("slots"), "_start")).alias("_slots"), F.min("_order").alias("_order"))
    # Documents without words fill no block; a hash gives them a slot.
    slot = F.coalesce(F.get("_slots", F.col("_copy")), F.element_at("_slots", -1), F.pmod("_order", F.lit(n_slots)))
    copies = (times.filter("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
              .select("_id", slot.alias("_slot")))
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_key"))
    return (rows.join(copies, F.col("_key").eqNullSafe(F.col("_id")))
            .select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c != "mix_slot"], F.col("_slot").alias("mix_slot")))
