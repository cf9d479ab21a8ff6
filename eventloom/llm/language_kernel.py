"""Language identification with string kernels.

Two texts are alike if they have many runs of letters in common: the kernel
counts the n-grams of one to three characters that occur in both, whatever
their number, and divides by the geometric mean of how many each has.  The
kernel is taken against a few landmark texts only (Nyström's method), and on
these values a ridge regression learns each language against all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters looked at together; longer texts are read in pieces that overlap by two.
PIECE = 1 << 20
#: Texts whose kernel values are worked out in one matrix product.
BATCH = 256


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything that is no letter."""
    table = np.full(0x110000, ord(" "), dtype=np.uint64)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def grams(text: str) -> np.ndarray:
    """The distinct n-grams of one to three characters, as numbers of 21 bits for each character, in ascending order.

    Letters are lower-cased, and every run of other characters is one space.
    """
    found = []
    for at in range(0, len(text), PIECE):
        codes = _letters()[np.frombuffer(text[at:at + PIECE + 2].encode("utf-32-le", "replace"), dtype="<u4")]
        if at == 0:
            codes = np.concatenate([[np.uint64(32)], codes])
        blank = codes == 32
        codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
        two = codes[:-1] << np.uint64(21) | codes[1:]
        three = two[:-1] << np.uint64(21) | codes[2:]
        found.append(np.unique(np.concatenate([np.unique(codes), two, three])))
    return np.unique(np.concatenate(found)) if len(found) > 1 else found[0] if found else np.empty(0, dtype=np.uint64)


@dataclass
class LanguageKernel:
    """A fitted model; its size depends on the number of landmarks and languages, not on the corpus."""

    languages: list[str]
    #: All n-grams of the landmarks in ascending order, and which landmark has which, divided by the root of their number.
    vocabulary: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray | None = None

    def kernel(self, texts: list[str | None]) -> np.ndarray:
        """The kernel of each text with each landmark, as one product of presence matrices."""
        present = np.zeros((len(texts), len(self.vocabulary)), dtype=np.float32)
        for row, text in zip(present, texts, strict=True):
            own = grams(text or "")
            if len(own):
                at = np.searchsorted(self.vocabulary, own)
                at[at == len(self.vocabulary)] = 0
                row[at[self.vocabulary[at] == own]] = 1 / np.sqrt(len(own))
        return present @ self.landmarks

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How likely each language is for each text, 0 to 1."""
        return np.clip(self.kernel(texts) @ self.weights, 0, 1)


def _landmark_model(texts: list[str], languages: list[str]) -> LanguageKernel:
    own = [grams(t) for t in texts]
    vocabulary = np.unique(np.concatenate(own))
    landmarks = np.zeros((len(vocabulary), len(own)), dtype=np.float32)
    for column, g in enumerate(own):
        landmarks[np.searchsorted(vocabulary, g), column] = 1 / np.sqrt(len(g))
    return LanguageKernel(languages, vocabulary, landmarks)


def _sampled(labelled: DataFrame, per_language: int, sample_chars: int) -> DataFrame:
    """Some texts of each language, chosen by a hash of the text; those over ``sample_chars`` only where others are too few."""
    pool = F.concat(F.when(F.char_length("text") > sample_chars, "long ").otherwise("short "), "lang")
    texts = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", pool.alias("_pool"))
    # Of a large pool only about four times the texts needed go on, so that few texts of a common language are ordered.
    shares = {r["_pool"]: min(1.0, 4 * per_language / r["count"]) for r in texts.groupBy("_pool").count().collect()}
    if not shares:
        return texts.select("lang", "text", F.lit(0).alias("_place")).limit(0)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("_pool")]
    hashed = texts.withColumn("_hash", F.xxhash64("text", F.lit("sample"))).filter(F.pmod("_hash", F.lit(2**32)) <= share * 2**32)
    order = Window.partitionBy("lang").orderBy(F.desc("_pool"), "_hash", "text")
    return hashed.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= per_language).select("lang", "text", "_place")


def fit_language_kernel(labelled: DataFrame, per_language: int = 300, landmarks: int = 128, sample_chars: int = 4000,
                        ridge: float = 1e-3) -> LanguageKernel:
    """Learn the languages in column ``lang`` from ``text``.

    At most ``per_language`` texts of each language are used, of at most
    ``sample_chars`` characters where there are enough of them, and ``landmarks``
    of these in all (one of each language at least) serve as landmarks.  Rows
    whose language is null or whose text has no letter teach nothing.  Every
    language has the same weight, however many texts it has.
    """
    sample = _sampled(labelled, per_language, sample_chars).orderBy("lang", "_place").toPandas()
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageKernel([], np.zeros(1, dtype=np.uint64), np.zeros((1, 1), dtype=np.float32), np.zeros((1, 0)))
    chosen = sample[sample["_place"] <= max(1, landmarks // len(languages))]
    model = _landmark_model(list(chosen["text"]), languages)
    # Nyström: with K the kernel among landmarks, the values of a text times K to the power of -1/2 are its features.
    values, vectors = np.linalg.eigh(model.kernel(list(chosen["text"])).astype(np.float64))
    sound = values > 1e-6 * values[-1]
    to_features = vectors[:, sound] / np.sqrt(values[sound])
    features = model.kernel(list(sample["text"])).astype(np.float64) @ to_features
    known = sample["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)[None, :]
    weight = (1 / known.sum(axis=0))[np.argmax(known, axis=1)][:, None]
    weighted = features * weight
    solved = np.linalg.solve(features.T @ weighted + ridge * np.eye(features.shape[1]), weighted.T @ known.astype(np.float64))
    model.weights = to_features @ solved
    return model


def identify_languages(docs: DataFrame, model: LanguageKernel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document.

    ``lang_pred`` is one of the learned languages, the first in order on ties.
    It is ``und``, with a score of 0, where the text is null or has no letter,
    or if nothing was learned.  Whole texts are read.  Repeated ids and rows
    keep a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = shared.value
        names = np.array([*kernel.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                scores = kernel.scores(part["text"].to_pylist())
                lettered = part["lettered"].to_numpy(zero_copy_only=False) & (len(kernel.languages) > 0)
                best = np.where(lettered, np.argmax(np.pad(scores, ((0, 0), (0, 1)), constant_values=-1), axis=1), -1)
                score = np.where(lettered, scores.max(axis=1, initial=0), 0.0)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score, pa.float64())})

    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered")).mapInArrow(run, "doc_id long, lang_pred string, score double")
