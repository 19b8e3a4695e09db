"""Lookup tables from code-list text: entries, fixed slices, dictionary blocks, airlines.

Every function takes a DataFrame of text lines with a line number, so the same
code serves lines read from files (see `landfall.sources.text`) and lines kept
in a table. Parsing is done with built-in regular-expression functions; line
order only matters where a later line must win, which is an aggregation by
key (`max_by` over the line number) rather than a sequential loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.values import empty_to_null, remove_apostrophes, replace_placeholders, strip_whitespace
from landfall.model import AIRLINE_COLUMNS, CODE_LIST_SLICES, CODE_LISTS

# One code-list entry: a key (single-quoted text or digits), '=', and a label
# (single-quoted text with '' for an apostrophe, double-quoted text, or bare
# text up to ';'), optionally followed by ';'. Group 1 is the key token and
# group 2 the label token, both with their quotes.
ENTRY_PATTERN = r"""^\s*('[^']*'|\d+)\s*=\s*('(?:[^']|'')*'|"[^"]*"|[^'";]+?)\s*;?\s*$"""


def parse_entry(line: Column | str) -> tuple[Column, Column, Column]:
    """(is_entry, key, label) of a code-list line; key and label are null when it is no entry.

    The key keeps its inner spaces exactly; the label loses its quotes and
    surrounding white space, and '' inside single quotes becomes '.
    """
    line = F.col(line) if isinstance(line, str) else line
    is_entry = line.rlike(ENTRY_PATTERN)
    key_token = F.regexp_extract(line, ENTRY_PATTERN, 1)
    label_token = F.regexp_extract(line, ENTRY_PATTERN, 2)
    key = F.when(key_token.startswith("'"), F.regexp_extract(key_token, r"^'(.*)'$", 1)).otherwise(key_token)
    quoted_label = F.regexp_replace(F.regexp_extract(label_token, r"^'(.*)'$", 1), "''", "'")
    double_quoted = F.regexp_extract(label_token, r'^"(.*)"$', 1)
    label = strip_whitespace(
        F.when(label_token.startswith("'"), quoted_label)
        .when(label_token.startswith('"'), double_quoted)
        .otherwise(label_token)
    )
    return is_entry, F.when(is_entry, key), F.when(is_entry, label)


def code_list_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the entry lines, adding `key` and `label` columns."""
    is_entry, key, label = parse_entry(line_col)
    return lines.where(is_entry).withColumns({"key": key, "label": label})


def last_value_per_key(df: DataFrame, keys: list[str], value: str, order: str) -> DataFrame:
    """One row per key, taking the value of the row that is last by `order`."""
    return df.groupBy(*keys).agg(F.max_by(value, order).alias(value))


def build_code_lookup(lines: DataFrame, list_name: str, list_col: str = "list_name") -> DataFrame:
    """Build one lookup dimension from its code-list lines; a repeated key keeps its later label.

    `lines` has columns (list_name, line_no, line). Integer lists cast their
    keys; text lists keep them exactly. Port codes and names lose apostrophes.
    """
    _, key_col, key_type, label_col = CODE_LISTS[list_name]
    entries = code_list_entries(lines.where(F.col(list_col) == list_name).select("line_no", "line"))
    if key_type == "int":
        entries = entries.withColumn("key", F.col("key").try_cast("int")).where(F.col("key").isNotNull())
    latest = last_value_per_key(entries, ["key"], "label", "line_no")
    out = latest.select(F.col("key").alias(key_col), F.col("label").alias(label_col))
    if list_name == "port":
        # Apostrophes are removed after the last-wins choice, so 'A''B' and 'AB' stay separate keys.
        out = out.select(
            remove_apostrophes(key_col).alias(key_col), remove_apostrophes(label_col).alias(label_col)
        )
    return out


def _python_slice(text: Column, start: int, end: int) -> Column:
    """text[start:end] with Python semantics for a non-negative start and any end."""
    n = F.length(text)
    stop = F.lit(end) if end >= 0 else n + F.lit(end)
    stop = F.least(stop, n)
    length = F.greatest(stop - F.lit(start), F.lit(0))
    return F.substr(text, F.lit(start + 1), length)


def slice_code_list(lines: DataFrame, list_col: str = "list_name") -> DataFrame:
    """Cut keys and labels at fixed character positions, exactly as fixed-offset scripts do.

    Short keys therefore lose characters; this is the literal behaviour, kept
    for comparison with the pattern-based `build_code_lookup`. Output: one row
    per (list_name, key), integer keys written in decimal, the later line
    winning for a repeated key.
    """
    parts = []
    for name, (k0, k1, v0, v1) in CODE_LIST_SLICES.items():
        _, _, key_type, _ = CODE_LISTS[name]
        stripped = strip_whitespace(F.col("line"))
        raw_key = _python_slice(stripped, k0, k1)
        if key_type == "int":
            bare = strip_whitespace(raw_key)
            key = F.when(bare.rlike(r"^[+-]?\d+$"), bare.try_cast("int").cast("string"))
        else:
            key = raw_key
        label = strip_whitespace(_python_slice(stripped, v0, v1))
        parts.append(
            lines.where(F.col(list_col) == name).select(
                F.lit(name).alias("list_name"), "line_no", key.alias("key"), label.alias("label")
            )
        )
    sliced = parts[0]
    for p in parts[1:]:
        sliced = sliced.unionByName(p)
    sliced = sliced.where(F.col("key").isNotNull() & (F.col("key") != ""))
    return last_value_per_key(sliced, ["list_name", "key"], "label", "line_no")


# A block opener in a SAS format dictionary: `value NAME` or `value $NAME`.
_VALUE_BLOCK = r"^\s*value\s+\$?([A-Za-z_][A-Za-z0-9_]*)"


def extract_code_lists(
    dictionary: DataFrame,
    document_col: str | None = None,
    comment_blocks: tuple[str, ...] = ("I94VISA",),
    bucket_lines: int = 1024,
) -> DataFrame:
    """Cut the code lists out of a label dictionary: one row per entry line inside a block.

    A block opens at `value NAME` (or `value $NAME`) and closes with the first
    entry line ending in ';'; a comment opening with one of `comment_blocks`
    is a block that closes at '*/'. A block left open ends before the next
    opener. Output columns: block, line_no, code, label; repeated keys all
    appear.

    Only the marker lines (openers and closers, a few per block) are put in
    line order, per document, to find each block's line range. Entry lines
    are then matched to ranges by an equi-join on buckets of `bucket_lines`
    lines plus a range filter, so the bulk of the lines spreads over tasks.
    """
    doc = F.col(document_col) if document_col else F.lit(0)
    comment_pattern = r"^\s*/\*\s*(" + "|".join(comment_blocks) + r")\b"
    line = F.regexp_replace(F.col("line"), r"\r$", "")
    value_name = F.regexp_extract(line, _VALUE_BLOCK, 1)
    comment_name = F.regexp_extract(line, comment_pattern, 1)
    is_entry, key, label = parse_entry(line)
    lines = dictionary.select(
        doc.alias("_doc"),
        "line_no",
        F.when(value_name != "", value_name).when(comment_name != "", comment_name).alias("_opens"),
        F.when(value_name != "", "value").when(comment_name != "", "comment").alias("_kind"),
        is_entry.alias("_entry"),
        (is_entry & F.rtrim(line).endswith(";")).alias("_ends_value"),
        line.contains("*/").alias("_ends_comment"),
        key.alias("code"),
        label.alias("label"),
    )

    markers = lines.where(F.col("_opens").isNotNull() | F.col("_ends_value") | F.col("_ends_comment"))
    upto_here = Window.partitionBy("_doc").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    markers = markers.withColumns(
        {
            "_start": F.max(F.when(F.col("_opens").isNotNull(), F.col("line_no"))).over(upto_here),
            "_block_kind": F.last("_kind", ignorenulls=True).over(upto_here),
        }
    )
    closes = ((F.col("_block_kind") == "value") & F.col("_ends_value")) | (
        (F.col("_block_kind") == "comment") & F.col("_ends_comment")
    )
    ends = markers.where(closes & F.col("_opens").isNull()).groupBy("_doc", "_start").agg(
        F.min("line_no").alias("_end")
    )
    following = Window.partitionBy("_doc").orderBy("line_no")
    openers = markers.where(F.col("_opens").isNotNull()).select(
        "_doc", F.col("line_no").alias("_start"), F.col("_opens").alias("block"),
        (F.lead("line_no").over(following) - 1).alias("_next"),
    )
    last_line = lines.groupBy("_doc").agg(F.max("line_no").alias("_last"))
    blocks = (
        openers.join(ends, ["_doc", "_start"], "left")
        .join(last_line, "_doc")
        .select("_doc", "_start", "block", F.coalesce("_end", "_next", "_last").alias("_end"))
        .withColumn(
            "_bucket",
            F.explode(F.sequence(F.floor(F.col("_start") / bucket_lines), F.floor(F.col("_end") / bucket_lines))),
        )
    )
    entries = lines.where(F.col("_entry")).withColumn("_bucket", F.floor(F.col("line_no") / bucket_lines))
    inside = (F.col("line_no") > F.col("_start")) & (F.col("line_no") <= F.col("_end"))
    return entries.join(blocks, ["_doc", "_bucket"]).where(inside).select("block", "line_no", "code", "label")


def build_airline_lookup(lines: DataFrame, header_line_no: int = 1, columns: Sequence[str] = AIRLINE_COLUMNS) -> DataFrame:
    """Airline dimension from airline CSV text lines (line_no, line), whose fields come in the order of `columns`.

    Each data line splits at its first four commas, so unquoted commas in the
    last field stay in it (a CSV reader would drop the tail). Empty fields
    become null; a missing, '-' or '\\N' name and a missing or '\\N'
    designator become 'unknown'. Repeated designators are all kept.
    """
    data = lines.where((F.col("line_no") != header_line_no) & (strip_whitespace(F.col("line")) != ""))
    parts = F.split(F.col("line"), ",", len(columns))
    fields = {name: empty_to_null(F.get(parts, F.lit(i))) for i, name in enumerate(columns)}
    fields["airline_name"] = replace_placeholders(fields["airline_name"], ["-", "\\N"])
    fields["iata_designator"] = replace_placeholders(fields["iata_designator"], ["\\N"])
    return data.select(*[fields[c].alias(c) for c in AIRLINE_COLUMNS])


def normalize_key(key: Column | str) -> Column:
    """Remove surrounding white space and trailing '*' characters; case is kept."""
    k = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(k, r"^\s+|[\s*]+$", "")


def normalize_code_keys(port_lookup: DataFrame, airline_lookup: DataFrame) -> DataFrame:
    """Port and airline lookups keyed by normalized codes, so padded or starred codes match.

    One row per (lookup, normalized code): the smallest name in binary order
    among the source rows sharing it, and how many source rows share it.
    """
    ports = port_lookup.select(
        F.lit("port").alias("lookup"), normalize_key("port_code").alias("code"), F.col("port_name").alias("name")
    )
    airlines = airline_lookup.select(
        F.lit("airline").alias("lookup"),
        normalize_key("iata_designator").alias("code"),
        F.col("airline_name").alias("name"),
    )
    return (
        ports.unionByName(airlines)
        .groupBy("lookup", "code")
        .agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("raw_codes"))
    )
