"""Mix sources to target weights by upsampling and downsampling their documents.

All logic uses DataFrame expressions. Source sizes are computed with partial aggregation and never
collected to the driver, so this handles any number of sources as well as heavy skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank.llm.columns import (
    left_join_lookup,
    null_safe_key,
    uniform_hash,
    temp_column_name,
    word_count,
)
from reelrank.operators.windows import with_running_sums
from reelrank.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def compute_source_targets(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Return the current (``source_size``) and ``target`` word counts for each ``source``.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned round-robin to the sources in code-point order. Null counts as a separate source and
    sorts last. A total of ``budget`` times the corpus word count is allocated by weight. Each
    target is capped at ``max_rate`` times the source size, and the excess is redistributed by
    weight to the other sources, up to their own caps.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_rate) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or rate may be negative"
        )
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    sources = materialize(_add_weights(materialize(sizes), weights))
    cap = col("source_size") * float(max_rate)
    words_per_weight = _words_per_weight(sources, cap, budget)
    target = least(cap, col("weight") * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def plan_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the row's replication count.

    ``copies`` is ``rate = target / source_size`` with stochastic rounding: ``floor(rate)``, plus
    one with probability equal to the fractional part. Sampling uses a hash of the seed, ``doc_id``
    (which may be null) and ``text``, so reruns are deterministic and duplicate rows get the same
    count. Sources with no words or no target get zero copies.
    """
    lookup = targets.select(null_safe_key("source"), "source_size", "target")
    rate = zeroifnull(try_divide("target", "source_size"))
    round_up = uniform_hash(seed, "doc_id", "text") < rate - floor(rate)
    return left_join_lookup(docs, null_safe_key("source"), lookup).withColumns(
        {"size": word_count("text"), "copies": floor(rate) + round_up.cast("long")}
    )


def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times given by :func:`plan_copies`."""
    row_col = temp_column_name()
    rows = docs.select("doc_id", "text", "source", struct("*").alias(row_col))
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        plan_copies(rows, targets, seed)
        .select(row_col, explode_copies)
        .select(f"{row_col}.*")
    )


def _add_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sizes.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_sums(sizes, [asc_nulls_last("source")], rank=lit(1))
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[index]
    )


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words allocated per unit of weight after redistributing the excess.

    Sources reach their caps in order of ``cap / weight``. Assuming that all sources before a given
    cutoff are capped never overestimates the allocation for the rest, and is exact at the true
    cutoff. The result is therefore the maximum over all cutoffs, with no iteration needed.
    """
    n_words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total_weight:
        return 0.0
    order = [cap / col("weight"), "source"]
    cumsums = with_running_sums(
        sources.filter("weight > 0"), order, held=cap, spent=col("weight")
    )
    remaining_words = budget * n_words - (col("held") - cap)
    remaining_weight = greatest(total_weight - (col("spent") - col("weight")), "weight")
    return cumsums.agg(F.max(remaining_words / remaining_weight)).first()[0]
