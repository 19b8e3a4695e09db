"""The language of a text, by multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters and single spaces. Runs of one to three
characters are hashed into buckets; a language's model is the log-probability
of each bucket, and a text gets the language under which its buckets are most
probable. Texts are scored in batches: the buckets of all texts of a batch are
looked up at once and summed per text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
BUCKET_BITS = 16
GRAM_LENGTHS = (1, 2, 3)
# About so many characters are scored at once, which bounds a task's memory.
GROUP_CHARS = 2_000_000


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all n-grams of the texts, how many each text has, and whether it has a letter."""
    joined = "\n".join([*(t or "" for t in texts), ""])
    ends = np.cumsum([len(t or "") + 1 for t in texts]) - 1  # the line feed after each text
    points = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    letter = points != ord(" ")
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # one space after each run of letters
    owner = np.searchsorted(ends, np.flatnonzero(kept), "left")
    points = points[kept].astype(np.uint64)
    buckets, owners = [], []
    for length in GRAM_LENGTHS:
        value = np.full(max(len(points) - length + 1, 0), length, np.uint64)
        for k in range(length):
            value = (value ^ points[k : k + len(value)]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        # runs that end in a letter and lie within one text
        inside = (points[length - 1 :] != ord(" ")) & (owner[length - 1 :] == owner[: len(value)])
        buckets.append((value >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)[inside])
        owners.append(owner[length - 1 :][inside])
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(texts))
    return buckets[order], counts, counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the buckets (a row for each language) and of the languages.

    `usual` is the mean log-probability of an n-gram in a text of each language.
    """

    languages: tuple[str, ...]
    log_buckets: np.ndarray
    log_languages: np.ndarray
    usual: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The most probable language of each text, its probability and the text's fit; `und`, 0 and no fit without letters.

        The fit is by how much the text's n-grams are more probable, on
        average, than usual in that language. It doesn't depend on the length,
        and lies far below 0 for languages that the model doesn't know.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
        buckets, counts, known = gram_buckets(texts)
        scores = np.tile(self.log_languages[:, None], len(texts)).astype(float)
        if known.any():
            first = (np.cumsum(counts) - counts)[known]
            for row, values in zip(scores, self.log_buckets):
                row[known] += np.add.reduceat(values[buckets], first, dtype=float)
        best = scores.argmax(axis=0)
        share = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        mean = (scores[best, np.arange(len(texts))] - self.log_languages[best]) / np.maximum(counts, 1)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, share, 0.0), np.where(known, mean - self.usual[best], np.nan)


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from texts with a language; rows where either is null are left out.

    About `max_rows` rows are used, shared out so that a rare language keeps all
    of its own: those with the smallest hashes of their texts, so a rerun learns
    the same; equal texts are used together. Their buckets are counted in Spark
    tasks; each task returns one row of counts for each language it met.
    Without any such row the model has no languages and answers `und`.
    """
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    rows = labelled.where(text.isNotNull() & lang.isNotNull()).select(text.alias("text"), lang.alias("lang"))
    shares, rest = [], max_rows
    by_language = sorted(rows.groupBy("lang").count().collect(), key=lambda r: r["count"])  # one row for each language
    for i, (name, n) in enumerate(by_language):
        used = min(n, rest // (len(by_language) - i))
        shares += [F.lit(name), F.lit(int(used / n * (1 << 53)))]
        rest -= used
    drawn = F.shiftrightunsigned(F.xxhash64("text", F.lit(1)), 11)
    chosen = rows.where(drawn < F.create_map(*shares)[F.col("lang")]) if shares else rows

    def count(batches):
        counted: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            langs, words = (c.to_pylist() for c in batch.columns)
            for lang in set(langs):
                own = [w for w, x in zip(words, langs) if x == lang]
                for part in _groups(own):
                    buckets = gram_buckets(part)[0]
                    counted[lang] = counted.get(lang, 0) + np.bincount(buckets, minlength=1 << BUCKET_BITS)
                texts[lang] = texts.get(lang, 0) + len(own)
        for lang, counts in counted.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": counts[used], "texts": [texts[lang]] + [0] * (len(used) - 1)})

    found = chosen.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long, texts long")
    summed = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    languages = tuple(sorted(summed["lang"].unique()))
    counts = np.full((len(languages), 1 << BUCKET_BITS), smoothing)
    row = np.searchsorted(np.array(languages, str), summed["lang"].to_numpy(str))
    np.add.at(counts, (row, summed["bucket"].to_numpy(int)), summed["n"].to_numpy(float))
    texts = np.bincount(row, weights=summed["texts"].to_numpy(float), minlength=len(languages))
    shares = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(shares).astype(np.float32), np.log(texts / max(texts.sum(), 1)), (shares * np.log(shares)).sum(axis=1))


def _groups(texts: list[str | None]):
    """The texts in order, in lists of about `GROUP_CHARS` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def predicted_language(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of `lang`, `score` (0 to 1) and `fit` for a text column, as `LanguageModel.predict` gives them.

    Null texts and texts without a letter get `und`, 0 and null. On a tie the
    language that sorts first is taken. The model is broadcast; its size is
    fixed by the buckets and the languages.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, fits = [], [np.empty(0)], [np.empty(0)]
        for part in _groups(texts.to_pylist()):
            found = shared.value.predict(part)
            langs += found[0]
            scores.append(found[1])
            fits.append(found[2])
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(fits), from_pandas=True)], names=["lang", "score", "fit"])

    return predict(text)
