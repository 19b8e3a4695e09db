"""Rejecting unusual texts by robust distances, per language and source.

Each text is a point of four transformed statistics. The typical point and its
spread are estimated per language and source from the tightest half of the
points (the subset whose covariance has the smallest determinant), so junk
cannot stretch the estimate that is meant to reveal it. Copies of a text count
once there, however many they are. A text is
rejected when its Mahalanobis distance from the typical point is larger than
nearly any ordinary text would have.

Everything is built-in column functions and aggregations. A group is never
gathered: each improvement step sums moments per slice of the distance, and
the slices (a few hundred for each group) are then added up in order.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.grouping import with_group_values
from landfall.llm.measures import with_text_measures
from landfall.session import ensure_checkpoint_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CORE_SHARE = 0.5  # of a group's points, for the estimate
STEPS = 4  # improvements of the core before the last estimate
SHARED_TEXTS = 50  # a source with so many different texts counts as much for its estimate as its language does
REJECTED_SHARE = 1e-5  # of ordinary points, were they normally distributed
# The statistics, each with the least spread it is given: differences below a few of these are never unusual.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbol_share": ("sqrt(n_symbols / n_words)", 0.1),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
    "line_repeats": ("ln(1 + 100 * n_dup_lines / n_words)", 0.5),
}
DIMENSIONS = len(STATISTICS)
PAIRS = list(combinations_with_replacement(range(DIMENSIONS), 2))


def chi_square_share(x: float, dimensions: int) -> float:
    """The share of a chi-square distribution that lies below x."""
    share, k = (1 - math.exp(-x / 2), 2) if dimensions % 2 == 0 else (math.erf(math.sqrt(x / 2)), 1)
    while k < dimensions:
        share -= (x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1)
        k += 2
    return share


def chi_square_bound(share: float, dimensions: int) -> float:
    """The value below which this share of a chi-square distribution lies."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, dimensions) < share else (low, middle)
    return high


def _spread_factor(share: float) -> float:
    """What a covariance of the innermost share of normal points is multiplied by to be that of all."""
    return share / chi_square_share(chi_square_bound(share, DIMENSIONS), DIMENSIONS + 2)


def _with_root(estimates: DataFrame, floors: tuple[float, ...] = tuple(floor for _, floor in STATISTICS.values())) -> DataFrame:
    """Replace covariances `c{i}{j}` by the lower triangular root `r{j}{i}` of the covariance matrix."""
    for i, j in ((i, j) for i in range(DIMENSIONS) for j in range(i + 1)):
        rest = F.col(f"c{j}{i}") - sum((F.col(f"r{i}{k}") * F.col(f"r{j}{k}") for k in range(j)), F.lit(0.0))
        root = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"r{j}{j}")
        estimates = estimates.withColumn(f"r{i}{j}", root)
    roots = [f"r{i}{j}" for i in range(DIMENSIONS) for j in range(i + 1)]
    return estimates.select("group", *[f"m{i}" for i in range(DIMENSIONS)], *roots)


def _with_distance(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add `distance`, the squared Mahalanobis distance of each point from its group's estimate."""
    joined = with_group_values(points, estimates, "group")
    for i in range(DIMENSIONS):
        solved = sum((F.col(f"r{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y{i}", (F.col(f"x{i}") - F.col(f"m{i}") - solved) / F.col(f"r{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(DIMENSIONS)), F.lit(0.0))
    return joined.select(*points.columns, distance.alias("distance"))


def _first_estimates(points: DataFrame) -> DataFrame:
    """Medians, and variances from the quartiles."""
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(DIMENSIONS)]
    found = points.groupBy("group").agg(*quartiles)
    means = {f"m{i}": F.col(f"q{i}")[1] for i in range(DIMENSIONS)}
    spread = lambda i: (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349  # of a normal distribution, in standard deviations
    variances = {f"c{i}{j}": spread(i) * spread(i) if i == j else F.lit(0.0) for i, j in PAIRS}
    return _with_root(found.withColumns(means | variances))


def _moments(rows: DataFrame, factor: float) -> DataFrame:
    """Estimates from columns `n`, `s{i}` (sums) and `s{i}{j}` (sums of products)."""
    means = {f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(DIMENSIONS)}
    products = {f"c{i}{j}": factor * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) for i, j in PAIRS}
    return _with_root(rows.withColumns(means).withColumns(products))


def _sums() -> list[Column]:
    first = [F.sum(f"x{i}").alias(f"s{i}") for i in range(DIMENSIONS)]
    return [F.count(F.lit(1)).alias("n"), *first, *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in PAIRS]]


def _core_estimates(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the `CORE_SHARE` of each group's points that are nearest by the given estimates."""
    slices = F.floor(16 * F.log2(F.col("distance") + 1e-3)).alias("slice")
    sums = _with_distance(points, estimates).groupBy("group", slices).agg(*_sums())
    nearer = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    added = [c for c in sums.columns if c not in ("group", "slice")]
    upto = sums.select("group", "slice", F.sum("n").over(Window.partitionBy("group")).alias("all"), *[F.sum(c).over(nearer).alias(c) for c in added])
    core = upto.where(F.col("n") >= CORE_SHARE * F.col("all")).groupBy("group").agg(F.min_by(F.struct(*added), "slice").alias("core"))
    return _moments(core.select("group", "core.*"), _spread_factor(CORE_SHARE))


def robust_estimates(points: DataFrame) -> DataFrame:
    """For each `group`, the typical point (`m{i}`) and the root of the covariance (`r{i}{j}`) of columns `x{i}`."""
    estimates = _first_estimates(points).checkpoint()
    for _ in range(STEPS):
        estimates = _core_estimates(points, estimates).checkpoint()
    ordinary = _with_distance(points, estimates).where(F.col("distance") <= chi_square_bound(0.975, DIMENSIONS))
    return _moments(ordinary.groupBy("group").agg(*_sums()), _spread_factor(0.975)).checkpoint()


def _blended_estimates(owners: DataFrame, estimates: DataFrame) -> DataFrame:
    """An estimate for each `owner`: its own and that of its `language`, weighed by its number `n` of texts.

    The weight changes little with each text, so no verdict hangs on a count.
    """
    values = F.struct(*[c for c in estimates.columns if c != "group"])
    own, shared = (estimates.select(F.col("group").alias(key), values.alias(name)) for key, name in (("owner", "own"), ("language", "shared")))
    joined = owners.join(own, "owner").join(shared, "language")
    weight = F.col("n") / (F.col("n") + SHARED_TEXTS)
    blend = lambda value: weight * value("own") + (1 - weight) * value("shared")
    product = lambda i, j: lambda name: sum((F.col(f"{name}.r{i}{k}") * F.col(f"{name}.r{j}{k}") for k in range(min(i, j) + 1)), F.lit(0.0))
    means = {f"m{i}": blend(lambda name, i=i: F.col(f"{name}.m{i}")) for i in range(DIMENSIONS)}
    covariances = {f"c{i}{j}": blend(product(i, j)) for i, j in PAIRS}
    return _with_root(joined.withColumns(means | covariances).withColumnRenamed("owner", "group"), floors=(0.0,) * DIMENSIONS)


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """A verdict for each document: id, the five text measures, `base_failed`, `kept`, `distance`.

    `base_failed` marks texts with fewer than 20 words (so also null and empty
    texts) or with over 30% of their words in repeated 8-word windows; they are
    rejected and take no part in the estimates, and their `distance` is null.
    The others are kept unless their squared distance is beyond what all but
    one in 100,000 normally distributed points have. A null language or source
    is a value of its own. The fewer different texts a source has in a
    language, the more its estimate leans on that of the whole language. Repeated rows give repeated result rows. Other columns
    of `docs` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = {id_col: id_col, text_col: "text", lang_col: "lang", source_col: "source"}
    rows = docs.select(*[F.col(f"`{k}`").alias(v) for k, v in names.items()])
    measured = with_text_measures(rows).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    statistics = {f"x{i}": F.when(~F.col("base_failed"), F.expr(x)) for i, (x, _) in enumerate(STATISTICS.values())}
    owner = F.to_json(F.struct("lang", "source"))
    measured = measured.withColumn("base_failed", failed).withColumns(statistics).withColumn("owner", owner).checkpoint()
    ordinary = measured.where(~F.col("base_failed"))
    measures = [c for c in measured.columns if c[:2] == "n_" or c == "word_chars"]
    # texts with the same measures are the same point
    different = ordinary.select("owner", "lang", *measures, *statistics).distinct().checkpoint()
    language = F.concat(F.lit("all of "), F.to_json(F.struct("lang"))).alias("language")
    owners = different.groupBy("owner", language).agg(F.count(F.lit(1)).alias("n"))
    groups = F.explode(F.array("owner", language)).alias("group")
    core = different.select(groups, *measures, *statistics).distinct().select("group", *statistics).checkpoint()
    estimates = _blended_estimates(owners, robust_estimates(core)).checkpoint()
    points = ordinary.select(id_col, F.col("owner").alias("group"), *measures, *statistics)
    judged = _with_distance(points, estimates).withColumn("base_failed", F.lit(False))
    bound = chi_square_bound(1 - REJECTED_SHARE, DIMENSIONS)
    columns = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (
        judged.select(*columns, "distance")
        .unionByName(measured.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance")))
        .select(*columns, F.coalesce(~F.col("base_failed") & (F.col("distance") <= bound), F.lit(False)).alias("kept"), "distance")
    )
