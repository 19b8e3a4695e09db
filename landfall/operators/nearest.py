"""The listed code nearest to one that isn't listed, by single-character edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.codelists import normalize_key

INDEXED_EDITS = 2


def compared_form(code: Column | str) -> Column:
    """A code without surrounding white space and trailing '*', with a to z as A to Z."""
    return F.translate(normalize_key(code), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def deletion_variants(code: Column, edits: int) -> Column:
    """The code and all texts left of it after up to `edits` characters are deleted."""
    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    variants = latest = F.array(code)
    for _ in range(edits):
        latest = F.array_distinct(F.flatten(F.transform(latest, shorter)))
        variants = F.array_union(variants, latest)
    return variants


def nearest_listed_codes(unlisted: DataFrame, listed: DataFrame) -> DataFrame:
    """For each unlisted code the listed one of its column that the fewest edits lead to.

    `unlisted` has `column_name`, `code` and `facts`; `listed` the same with
    each code once, where `facts` settles ties (the more the better, then the
    smaller code). Adds `suggested`, `distance` and `candidates`, the number of
    listed codes at that distance.

    Two codes within two edits of each other have a text in common once up to
    two characters are deleted from each, so an equi-join on these texts finds
    them without comparing every pair. The few codes that have no listed one
    so near look through the code list, whose length doesn't grow with the data.
    """
    codes = unlisted.withColumn("_form", compared_form("code"))
    targets = listed.select("column_name", F.col("code").alias("listed"), F.col("facts").alias("_carried"), compared_form("code").alias("_listed_form")).distinct()
    longest = targets.groupBy("column_name").agg(F.max(F.length("_listed_form")).alias("_longest"))
    within_reach = codes.join(longest, "column_name").where(F.length("_form") <= F.col("_longest") + INDEXED_EDITS)
    variants = within_reach.select("column_name", "code", "_form", F.explode(deletion_variants(F.col("_form"), INDEXED_EDITS)).alias("_variant"))
    index = targets.withColumn("_variant", F.explode(deletion_variants(F.col("_listed_form"), INDEXED_EDITS)))
    pairs = variants.join(index, ["column_name", "_variant"]).select("column_name", "code", "_form", "listed", "_listed_form", "_carried").distinct()
    ranked = F.struct(F.levenshtein("_form", "_listed_form").alias("distance"), (-F.col("_carried")).alias("carried"), F.col("listed"))
    near = pairs.withColumn("_match", ranked).where(F.col("_match.distance") <= INDEXED_EDITS)
    by_distance = near.groupBy("column_name", "code", "_match.distance").agg(F.min("_match").alias("best"), F.count(F.lit(1)).alias("candidates"))
    found = by_distance.groupBy("column_name", "code").agg(F.min(F.struct("distance", "best", "candidates")).alias("_found"))
    settled = codes.join(found, ["column_name", "code"], "left")

    lists = targets.groupBy("column_name").agg(F.collect_list(F.struct("listed", "_listed_form", "_carried")).alias("_list"))  # one row for each code list
    matches = F.transform("_list", lambda t: F.struct(F.levenshtein(F.col("_form"), t["_listed_form"]).alias("distance"), (-t["_carried"]).alias("carried"), t["listed"].alias("listed")))
    far = settled.where("_found is null").join(F.broadcast(lists), "column_name", "left").withColumn("_matches", matches).withColumn("_best", F.array_min("_matches"))
    same = F.size(F.filter("_matches", lambda m: m["distance"] == F.col("_best.distance"))).cast("long")
    result = lambda rows, best, candidates: rows.select("column_name", "code", "facts", F.col(f"{best}.listed").alias("suggested"), F.col(f"{best}.distance").alias("distance"), candidates.alias("candidates"))
    return result(settled.where("_found is not null"), "_found.best", F.col("_found.candidates")).unionByName(result(far, "_best", same))
