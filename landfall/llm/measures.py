"""Counts over whole texts, as built-in column functions only.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Null texts and texts without words have zero
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def count_words(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _from_second(array: Column, skip: int = 1) -> Column:
    return F.slice(array, skip + 1, F.size(array) + 1)


def _words_in_repeats(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more; `windows` holds the hashes by position."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.zip_with(
        placed, _from_second(placed), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>"))
    )
    starts = F.sort_array(F.array_distinct(F.flatten(twice)))
    covered = F.zip_with(starts, _from_second(starts), lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a))
    return F.aggregate(covered, F.lit(0), lambda n, x: n + x)


def with_text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (long) to each row.

    `word_chars` counts the code points in words, `n_symbols` the characters
    `#*$%&|<>`, `n_dup_lines` the lines with a word that equal an earlier line,
    and `n_repeat_words` the words in 8-word windows that occur twice or more
    in the text, the first occurrence included. Each array is a column of its
    own, so that it is made once; hashes of 2, 4 and then 8 words are combined
    from neighbours, so the work grows with the words of a text.
    """
    text = F.col(f"`{text_col}`")
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    pair = lambda array, skip: F.zip_with(array, _from_second(array, skip), lambda a, b: F.xxhash64(a, b))
    measured = (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns({"_n": F.size("_words"), "_h": F.transform("_words", lambda w: F.xxhash64(w))})
        .withColumn("_h", pair(F.col("_h"), 1))
        .withColumn("_h", pair(F.col("_h"), 2))
        .withColumn("_h", pair(F.col("_h"), 4))
        .withColumn("_h", F.slice("_h", 1, F.greatest(F.col("_n") - (WINDOW_WORDS - 1), F.lit(0))))
    )
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    counts = {
        "n_words": F.col("_n"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit(SYMBOL)), F.lit(0)),
        "n_dup_lines": F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)),
        "n_repeat_words": F.when(repeats, _words_in_repeats(F.col("_h"))).otherwise(0),
    }
    return measured.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_words", "_lines", "_n", "_h")
