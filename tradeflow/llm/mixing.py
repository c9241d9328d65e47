"""Mixing of document sources to target weights.

Iterative proportional fitting scales the tokens of each combination of source,
language and topic until all three marginals meet their targets. A document is
then sampled with its combination's share.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.storage import shared_checkpoint_dir, staged

log = logging.getLogger(__name__)

#: The target of a column: the weight of each of its values, or an exponent for their token counts.
Target = float | Mapping[str | None, float]
#: Exponents under 1 raise the share of small sources, languages and topics.
TARGETS: Mapping[str, Target] = {"source": 0.7, "lang": 0.8, "topic": 0.8}
#: Share of all tokens to keep.
KEPT_SHARE = 0.5
#: Raking ends when a round moves less than this share of the kept tokens.
TOLERANCE = 0.005
#: Raking that has not settled by then fails.
MAX_ROUNDS = 200
#: A document has the first topic of which it holds a term, or else "general".
TOPIC_TERMS = {
    "legal": ["icense", "rights reserved", "opyright"],
    "contact": ["@"],
    "web": ["http://", "https://", "www."],
}


def topic(text: str = "text", terms: Mapping[str, list[str]] = TOPIC_TERMS) -> Column:
    """The topic of a text by the terms that it holds."""
    found = F.lit("general")
    for name, own in reversed(terms.items()):
        found = F.when(reduce(Column.__or__, [F.contains(F.col(text), F.lit(t)) for t in own]), name).otherwise(found)
    return found


def description(topics: Column | None = None) -> list[Column]:
    """``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` (words) of a document.

    ``topics`` gives the topic where documents have one; otherwise terms in the text
    tell it. Null and empty texts have no tokens.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit("\\S+")), F.lit(0)).cast("long")
    named = topic() if topics is None else topics
    return [F.col("doc_id"), F.col("source"), F.col("lang"), named.alias("topic"), tokens.alias("n_tokens")]


def _weight(name: str, target: Target) -> Column:
    """The target weight of a value, from its name or from its ``tokens``."""
    if not isinstance(target, Mapping):
        return F.pow("tokens", F.lit(float(target)))
    weight = F.lit(0.0)
    for value, own in target.items():
        weight = F.when(F.col(name).eqNullSafe(F.lit(value)), float(own)).otherwise(weight)
    return weight


def _with_target(cells: DataFrame, name: str, target: Target, kept: float) -> DataFrame:
    """Adds the tokens to keep of each value of column ``name``; they add up to ``kept``."""
    values = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    weights = values.select(F.col(name).alias("value"), _weight(name, target).alias("target"))
    total = weights.agg(F.sum("target")).first()[0]
    if kept and not total:
        raise ValueError(f"no value of {name} has both tokens and a target weight")
    scaled = weights.select("value", (F.col("target") * (kept / (total or 1.0))).alias(f"{name} target"))
    return cells.join(scaled, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")


def sampling_shares(described: DataFrame, targets: Mapping[str, Target] = TARGETS, kept_share: float = KEPT_SHARE) -> DataFrame:
    """The share of documents to sample for each combination of the named columns.

    ``targets`` names the columns. Either it gives weights for a column's values, in any
    unit, and values without one are left out; or it gives an exponent, and the weight of a
    value is its token count to that power. The targets of a column add up to ``kept_share``
    of the tokens. No share exceeds 1: where a combination has too few tokens, the others of
    its column make up for it as far as the remaining targets allow. Targets that can't be
    met together are met as nearly as raking gets, with a warning. Null is a value like any
    other. Combinations without tokens get ``kept_share``.
    """
    shared_checkpoint_dir(described.sparkSession)
    names = list(targets)
    cells = described.groupBy(*names).agg(F.sum("n_tokens").cast("double").alias("tokens")).checkpoint()
    kept = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    for name, target in targets.items():
        cells = _with_target(cells, name, target, kept)
    cells = _raked(cells.withColumn("weight", F.col("tokens") * kept_share).checkpoint(), names, kept)
    share = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(kept_share)
    return staged(cells.select(*names, share.alias("share")), "sampling-shares")


def _raked(cells: DataFrame, names: list[str], kept: float) -> DataFrame:
    """``cells`` with each ``weight`` scaled to the targets of one column after another, until a round changes little.

    ``missed`` are the tokens that the weights still had to move for single columns. It
    stays high when the targets contradict each other or the tokens at hand.
    """
    for _ in range(MAX_ROUNDS):
        cells = cells.withColumns({"before": F.col("weight"), "missed": F.lit(0.0)})
        for name in names:
            total = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("scaled", F.when(total > 0, F.col("weight") * F.col(f"{name} target") / total).otherwise(0.0))
            missed = F.col("missed") + F.abs(F.col("scaled") - F.col("weight"))
            cells = cells.withColumns({"missed": missed, "weight": F.least("tokens", "scaled")})
        cells = cells.drop("scaled").checkpoint()
        sums = cells.agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("missed"), F.sum("weight")).first()
        moved, missed, reached = (s or 0.0 for s in sums)
        if moved <= TOLERANCE * kept:
            missed = max(missed, kept - reached)
            if missed > 2 * len(names) * TOLERANCE * kept:
                log.warning("the targets of %s can't all be met: %.1f%% of the tokens are off", ", ".join(names), 100 * missed / kept)
            return cells
    raise RuntimeError(f"raking has not settled after {MAX_ROUNDS} rounds")


def with_sampling(described: DataFrame, shares: DataFrame, seed: int = 17) -> DataFrame:
    """Adds each document's sampling ``probability`` and whether it is ``selected``.

    The draw is a hash of ``seed`` and the row, so a repeated run selects the
    same documents, and repeated rows share their fate.
    """
    names = [c for c in shares.columns if c != "share"]
    other = shares.select(*[F.col(c).alias(f"{c} of share") for c in names], F.col("share").alias("probability"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{c} of share")) for c in names])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", *names, "n_tokens"), F.lit(1 << 30)) / (1 << 30)
    joined = described.join(other, same).drop(*[f"{c} of share" for c in names])
    return joined.withColumn("selected", draw < F.col("probability"))


def mixed(
    docs: DataFrame, targets: Mapping[str, Target] = TARGETS, kept_share: float = KEPT_SHARE, topics: Column | None = None
) -> DataFrame:
    """The sampled rows of ``docs``, all columns kept."""
    rows = docs.select(F.struct("*").alias("row"), *description(topics))
    shares = sampling_shares(docs.select(*description(topics)), targets, kept_share)
    return with_sampling(rows, shares).where("selected").select("row.*")
