"""The corpus operators against plain versions on small tables with odd rows.  All texts are made up for the tests."""

import hashlib
import random
import re
import string
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from eventloom.functions.graph import connected_components
from eventloom.llm import line_dedup, mixing, near_dedup, packing, paragraph_sketch, quality_rules, sharding, suffix_dedup, vector_topk, window_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, _block int, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and lines, a hot source, nulls, empty and long texts, blanks of all kinds."""
    rng = random.Random(5)
    base, passage, line = sentence(rng, 120), sentence(rng, 30), "Please ACCEPT our cookies"
    texts = [None, "", " \n\t", "one", "One", "\x0b two\x0cwords ", base, base, base + " end", base.replace("a", "b", 1), base.upper(),
             sentence(rng, 40) + " " + passage + " " + sentence(rng, 9), passage, passage + "\n" + sentence(rng, 20), sentence(rng, 6000),
             f"{line}\nshort\n{line}\n{sentence(rng, 9)}", f"  {line.lower()}\t\nshort", f"{line}", "x " * 200, "x " * 90]
    texts += [sentence(rng, rng.randint(1, 60)) for _ in range(25)] + [base[:i] + "q" + base[i:] for i in range(0, 300, 25)]
    ids = rng.sample(range(-50, 10**6), len(texts))
    return [(i, t, None, rng.choice([None, "b", "hot", "hot", "hot"]), None, 1, 2, "s") for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Only odd rows: ids null or repeated, whole rows repeated."""
    return spark.createDataFrame([(None, None, None, None, None, None, None, None)] * 2
                                 + [(None, "no id " * 20, None, "a", None, None, None, None), (3, "same row " * 30, None, "a", 1, 1, 1, "1")]
                                 + [(3, "same row " * 30, None, "a", 1, 1, 1, "1"), (3, "same id, other text", None, "a", 1, 1, 1, "1")], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_windows_match_a_plain_scan(docs, rows):
    got, first = by_id(window_dedup.remove_repeated_windows(docs, 13)), {}
    for i, text in sorted((r[0], r[1] or "") for r in rows):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j:j + 13]), i) < i:
                gone[j:j + 13] = [True] * 13
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
        covered = [x for start, end in got[i].removed for x in range(start, end)]
        assert covered == [j for j, g in enumerate(gone) if g]


def test_strings_match_a_plain_scan(docs, rows):
    for length in (8, 50):
        got, first = by_id(suffix_dedup.remove_repeated_strings(docs, length)), {}
        for i, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
            gone = [False] * len(text)
            for j in range(len(text) - length + 1):
                if first.setdefault(text[j:j + length], i) < i:
                    gone[j:j + length] = [True] * length
            spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), sum(gone), spans)
            assert got[i].kept == bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_anchors_are_the_same_however_a_text_is_cut():
    grams = np.random.default_rng(5).integers(0, 40, 1000, dtype=np.uint64) << np.uint64(40)
    plain = [at + int(np.argmin(grams[at:at + 25])) for at in range(976)]
    for piece in (1, 7, 975, 976, 2000):
        assert suffix_dedup.anchors(grams, 25, piece).tolist() == plain


def test_a_passage_that_most_documents_share_fills_no_single_task(spark):
    rng, n_ranges = random.Random(6), 16
    passage = sentence(rng, 20)[:70]
    texts = [sentence(rng, 12) + passage + sentence(rng, 12) for _ in range(3000)]
    blocks = [pa.table({"_block": [b] * 1000, "_id": range(b, 3000, 3), "doc_id": range(b, 3000, 3), "text": texts[b::3]}) for b in range(3)]
    sent = pa.concat_tables(suffix_dedup._send_grams(50, 26, 40, n_ranges)((pa.scalar(b),), t) for b, t in enumerate(blocks))
    shared = pa.concat_tables(suffix_dedup._shared_grams((pa.scalar(r),), sent.filter(pc.equal(sent["_range"], r))) for r in sent["_range"].unique().to_pylist())
    shared = shared.append_column("kind", pa.array(["gram"] * len(shared)))
    entries = dict.fromkeys(range(n_ranges), 0)
    for b, t in enumerate(blocks):
        for run in suffix_dedup._send_runs(50, 26, 40, n_ranges)(t, shared.filter(pc.equal(shared["_block"], b))).to_pylist():
            entries[run["_range"]] += run["n"]
    assert max(entries.values()) < 2 * sum(entries.values()) / n_ranges

    got, first = by_id(suffix_dedup.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))), {}
    for i, text in enumerate(t.encode() for t in texts):
        gone = [False] * len(text)
        for j in range(len(text) - 49):
            if first.setdefault(text[j:j + 50], i) < i:
                gone[j:j + 50] = [True] * 50
        assert got[i].kept == bytes(b for b, g in zip(text, gone, strict=True) if not g)


def test_loser_tree_merges_and_knows_common_prefixes():
    rng = random.Random(2)
    common = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    for k in (1, 2, 5, 8):
        runs = [sorted(bytes(rng.choices(b"ab\x00", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 30))) for _ in range(k)]
        coded = [(r, [common(a, b) for a, b in zip([b"", *r], r, strict=False)]) for r in runs]
        out = [(runs[r][at], c) for r, at, c in suffix_dedup.merged(coded)]
        assert [s for s, _ in out] == sorted(s for r in runs for s in r)
        assert [c for _, c in out] == [common(a, b) for (a, _), (b, _) in zip([(b"", 0), *out], out, strict=False)]


def test_lines_match_a_plain_scan(docs, rows):
    got, first = by_id(line_dedup.drop_repeated_lines(docs)), {}
    for i, text in sorted((r[0], r[1] or "") for r in rows):
        lines, kept = text.split("\n"), []
        for line in lines:
            key = line.strip(" \t\n\x0b\f\r").translate(LOWER)
            if len(key) < 10 or first.setdefault(key, i) >= i:
                kept.append(line)
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert got[i].score == "s" and got[i]["size"] == 1


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_match_all_pairs(docs, rows, words):
    sets = {}
    for i, text in ((r[0], r[1] or "") for r in rows):
        w = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = by_id(near_dedup.near_duplicates(docs, words))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.node: r.root for r in connected_components(links).collect()} == dict.fromkeys(range(1, 41), 0)


def test_fingerprints(docs, rows):
    got, ordered = by_id(paragraph_sketch.fingerprints(docs)), sorted((r[0], r[1] or "") for r in rows)
    parts = lambda text: set(re.findall(paragraph_sketch.PARAGRAPH, text))
    near = lambda a, b: 1 - len(parts(a) ^ parts(b)) / max(1, len(parts(a)) + len(parts(b)))
    prints = {}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert (r.near_edited, r.near_next) == pytest.approx((near(text, edited), near(text, after)))
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
    assert len(set(prints.values())) == len({frozenset(parts(t)) for t in prints})


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    source, target, taken = {i: s for i, _, s in rows}, {}, {}
    for r in got.collect():
        target[source[r.doc_id]] = r.target
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    assert sum(target.values()) == pytest.approx(sum(1 + i % 50 for i in range(3000)))
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    assert got.filter("taken > 3 * size").isEmpty() and sorted(got.collect()) == sorted(got.collect())


def test_small_sources_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(i, "w w w", f"small {i}") for i in range(200)] + [(i, "w " * 100, "large") for i in range(200, 400)],
                                 "doc_id long, text string, source string")
    got = by_id(mixing.mix_sources(docs))
    assert all(got[i].target == got[i].taken == 9 for i in range(200))
    assert sum(got[i].taken for i in range(200, 400)) == pytest.approx(got[200].target, abs=0.5)
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} >= set(range(200))


def test_every_stretch_of_the_mix_has_its_shares(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "abc"[i % 3]) for i in range(6000)] + [(-1, "", "a")], "doc_id long, text string, source string")
    got = sorted((r.mix_slot, r.source, len(r.text.split())) for r in mixing.mixed_documents(docs).collect())
    total, n_slots = sum(n for *_, n in got), got[-1][0] + 1
    for part in range(8):
        here = [(s, n) for slot, s, n in got if slot * 8 // n_slots == part]
        assert sum(n for _, n in here) == pytest.approx(total / 8, rel=0.03)
        for source, weight in zip("abc", (1, 2, 3), strict=True):
            assert sum(n for s, n in here if s == source) == pytest.approx(weight / 6 * total / 8, rel=0.06)
    assert mixing.mixed_documents(docs.filter("doc_id < 0")).count() == 1


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 100)], "_source string, size long")
    got = {r._source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"b": 30.0, "a": 45.0, None: 135.0})


def test_packing_fills_batches_and_limits_are_best(docs, rows):
    got = packing.pack_batches(docs, n_buckets=3, batch_tokens=400).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows} and len({(r.bucket, r.batch, r.slot) for r in got}) == len(rows)
    for r in got:
        assert r.n_tokens <= r.padded_tokens and (r.slot + 1) * r.padded_tokens <= max(400, r.padded_tokens)
    lengths = [(2, 5), (3, 1), (9, 4), (10, 2), (30, 1)]
    cost = lambda limits: sum(n * min(x for x in limits if x >= length) for length, n in lengths)
    best = min(cost((a, b, 30)) for a, _ in lengths for b, _ in lengths)
    assert cost(packing.bucket_limits(lengths, 3)) == best


def test_limits_of_many_lengths_are_the_best():
    rng = random.Random(1)
    for size in (1, 2, 40):
        histogram = [(length, rng.randint(1, 50)) for length in sorted(rng.sample(range(1, 5000), size))]
        best = {(0, 0): 0}
        for buckets in range(1, 6):
            for end in range(buckets, size + 1):
                best[buckets, end] = min(best[buckets - 1, start] + histogram[end - 1][0] * sum(n for _, n in histogram[start:end])
                                         for start in range(end) if (buckets - 1, start) in best)
        limits = packing.bucket_limits(histogram, 5)
        padded = sum(n * min(x for x in limits if x >= length) for length, n in histogram)
        assert len(limits) <= 5 and padded == min(best[b, size] for b in range(1, 6) if (b, size) in best)


def test_batches_follow_a_given_order(spark):
    docs = spark.createDataFrame([(i, "w w w", 999 - i) for i in range(1000)], "doc_id long, text string, place int")
    got = by_id(packing.pack_batches(docs, batch_tokens=30, order="place"))
    assert all(got[i].batch == (999 - i) // 10 for i in range(1000))


def test_a_text_of_very_many_lines_takes_time_in_proportion(spark):
    line = "the same long line number {}"
    docs = spark.createDataFrame([(i, "\n".join(map(line.format, range(i % 2, 60_000)))) for i in range(2)], "doc_id long, text string")
    start = time.monotonic()
    got = by_id(line_dedup.drop_repeated_lines(docs))
    assert (got[0].n_dropped, got[1].n_lines, got[1].n_dropped, got[1].text) == (0, 59_999, 59_999, "")
    assert time.monotonic() - start < 30


def test_columns_of_any_name_are_carried_along(spark):
    names = ["_id", "_doc", "_key", "_lines", "_slot", "_text_hash", "mix_slot", "place", "size"]
    docs = spark.createDataFrame([(1, "a line that is long", "s", *range(9)), (2, "a line that is long\nmore", "s", *range(9))],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    assert {r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {"a line that is long", "more"}
    assert {(r["_id"], r["place"]) for r in mixing.mixed_documents(docs).collect()} == {(0, 7)}


def test_shards_fit_and_only_large_ones_split(docs, rows):
    got = sharding.assign_shards(docs, max_bytes=3000).collect()
    shards = {r.shard: r for r in got}
    for name, r in shards.items():
        own = [x for x in got if x.shard == name]
        assert sum(x.n_bytes for x in own) == r.shard_bytes and (r.shard_bytes <= 3000 or len(own) == 1)
        assert not any(other != name and other.startswith(name) for other in shards)
    assert len(got) == len(rows)


def test_top_k_matches_all_scores(spark):
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(-2, 2)) for _ in range(5)], 0) for i in range(150)] + [(900, None, 0), (901, [1.0, None], 0), (902, [float("nan")] * 5, 0), (None, [1.0] * 5, 0)]
    vectors = vector_topk.quantized(spark.createDataFrame(rows, "vec_id long, v array<float>, score int"), "vec_id", "v", 4)
    want = []
    for q, a, _ in rows[:150:50]:
        scores = sorted((-sum(int(4 * x) * int(4 * y) for x, y in zip(a, b, strict=True)), i) for i, b, _ in rows[:150] if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert sorted(map(tuple, vector_topk.top_k(vectors.filter("_id % 50 = 0"), vectors).collect())) == want


def test_quality_rules_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 30) if i % 3 else " ".join(f"{w.upper()}!!" for w in sentence(rng, 30).split()), int(bool(i % 3))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.fit_quality_rules(table, table)
    got = quality_rules.score_documents(table, rules).filter(quality_rules.held_out(F.col("doc_id"))).collect()
    assert len(got) > 60 and sum((r.score >= 0.3) == r.quality for r in got) >= 0.97 * len(got)
    blank = quality_rules.score_documents(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), rules).collect()
    assert blank[0].score == blank[1].score and 0 <= blank[0].score <= 1


OPERATORS = [window_dedup.remove_repeated_windows, suffix_dedup.remove_repeated_strings, line_dedup.drop_repeated_lines, near_dedup.near_duplicates,
             paragraph_sketch.fingerprints, mixing.mix_sources, mixing.mixed_documents, packing.pack_batches, sharding.assign_shards]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_and_odd_tables(nothing, odd, operator):
    assert operator(nothing).collect() == []
    got = operator(odd).collect()
    assert len(got) >= 6 and {r.doc_id for r in got} == {None, 3}


def test_search_and_quality_on_empty_tables(spark, nothing):
    none = vector_topk.quantized(spark.createDataFrame([], "vec_id long, v array<float>"), "vec_id", "v")
    assert vector_topk.top_k(none, none).collect() == []
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.score_documents(nothing, quality_rules.fit_quality_rules(nothing, labels)).collect() == []
