"""Mix sources with temperature sampling so that large sources do not dominate small ones.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the
natural distribution, and 0 makes it uniform. Each source then fills its part of the token budget from
blocks of its documents, which are permuted separately for every epoch. Only built-in Spark functions
are used, and only aggregates are collected to the driver, regardless of the number of sources.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tonnecast.llm.columns import (
    nest_columns,
    document_key,
    unnest_columns,
    sanitize_text,
    extract_words,
)
from tonnecast.operators.joins import salted_join
from tonnecast.operators.ranking import with_exclusive_running_sum
from tonnecast.session import materialize

_BISECTION_STEPS_PER_PASS = 7
_BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixSettings:
    """Constraints and sampling settings for a source mix.

    ``budget`` is the total token count and defaults to the corpus size. The entropy of the weights must
    reach ``target_entropy`` (in nats), which by default is interpolated by ``evenness`` between the entropies
    of the natural and uniform distributions. No source may be read more than ``max_epochs`` times; this
    limit takes precedence over the entropy target.
    """

    budget: int | None = None
    evenness: float = 0.75
    target_entropy: float | None = None
    max_epochs: float = 4.0
    block_tokens: int = 32_768
    seed: int = 0


def _evaluate_exponents(totals: DataFrame, exponents: Sequence[float]) -> list[Row]:
    """Return the normalising constant ``z``, weight entropy and maximum epochs per token, sorted by exponent."""
    candidates = totals.select(
        "tokens", F.explode(F.lit(list(exponents))).alias("exponent")
    )
    return sorted(
        candidates.withColumn("power", F.pow("tokens", "exponent"))
        .groupBy("exponent")
        .agg(
            F.expr("sum(power) AS z"),
            F.expr("ln(sum(power)) - sum(power * ln(power)) / sum(power) AS entropy"),
            F.expr("max(power / tokens) / sum(power) AS epochs_per_token"),
        )
        .collect()
    )


def _bisect(totals: DataFrame, is_too_high: Callable[[Row], bool]) -> tuple[Row, Row]:
    """Return the statistics of the two exponents that bracket the point where ``is_too_high`` becomes true.

    Each pass over the sources evaluates all possible midpoints for the next several bisection steps.
    """
    low, high, n_steps = 0.0, 1.0, 2**_BISECTION_STEPS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        results = _evaluate_exponents(
            totals, [low + (high - low) * step / n_steps for step in range(n_steps + 1)]
        )
        while len(results) > 2:
            mid = len(results) // 2
            results = results[: mid + 1] if is_too_high(results[mid]) else results[mid:]
        low, high = results[0].exponent, results[1].exponent
    return results[0], results[1]


def add_temperature_weights(
    totals: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` to a table of positive ``tokens`` totals per source.

    Uses the largest exponent in [0, 1] that meets the entropy target, increased if needed to respect ``max_epochs``.
    """
    exponent, z, budget = 1.0, 1.0, 0
    if endpoints := _evaluate_exponents(totals, [0.0, 1.0]):
        uniform, natural = endpoints
        budget = natural.z if settings.budget is None else settings.budget
        target_entropy = settings.target_entropy
        if target_entropy is None:
            target_entropy = natural.entropy + settings.evenness * (
                uniform.entropy - natural.entropy
            )

        def within_epoch_limit(stats: Row) -> bool:
            return stats.epochs_per_token * budget <= settings.max_epochs * (1 + 1e-12)

        def meets_entropy_target(stats: Row) -> bool:
            return stats.entropy >= target_entropy - 1e-12

        if not within_epoch_limit(natural):
            raise ValueError(
                f"{settings.max_epochs} epochs of {natural.z:.0f} tokens cannot fill {budget}"
            )
        lower, upper = _bisect(
            totals,
            lambda stats: within_epoch_limit(stats) and not meets_entropy_target(stats),
        )
        selected = (
            lower
            if within_epoch_limit(lower) and not meets_entropy_target(upper)
            else upper
        )
        exponent, z = selected.exponent, selected.z
    weight = F.pow("tokens", exponent) / z
    source_budget = F.round(weight * float(budget)).cast("long")
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def _assign_block_epochs(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return, per block, the epochs in which it starts within its source's budget and its token offset in each."""
    n_epochs = F.ceil(F.col("budget") / F.col("tokens")).cast("int").alias("n_epochs")
    budgets = weights.filter("budget > 0").select("source", "budget", n_epochs)
    block_epochs = (
        salted_join(blocks, budgets, ["source"], "lot")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("n_epochs") - 1)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "lot"))
    )
    return (
        with_exclusive_running_sum(
            block_epochs, ["source"], ["epoch", "turn", "lot"], F.col("tokens")
        )
        .filter("before < budget")
        .groupBy("source", "lot")
        .agg(F.collect_list(F.struct("epoch", "before", "budget")).alias("visits"))
    )


def _disambiguate_duplicates(keyed_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each row a unique sampling key (``draw``), and return the result with and without the ``row`` column.

    Rows with the same id and text share a key. They are numbered, and all but the first are rehashed with their number.
    """
    sizes = materialize(keyed_docs.drop("row"))
    if sizes.groupBy("draw").count().filter("count > 1").isEmpty():
        return keyed_docs, sizes
    with_ids = materialize(
        keyed_docs.withColumn("serial", F.monotonically_increasing_id())
    )
    ranked = with_exclusive_running_sum(
        with_ids.drop("row"), ["draw"], ["source", "tokens", "serial"], F.lit(1)
    )
    sizes = materialize(
        ranked.withColumn(
            "draw", F.expr("IF(before = 0, draw, xxhash64(draw, before))")
        )
    )
    return (
        with_ids.select("serial", "row")
        .join(sizes, "serial")
        .select(*keyed_docs.columns),
        sizes,
    )


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return the sampled mix, with one row per document for each zero-based ``epoch`` in which it is sampled.

    Sorting by the added ``progress`` column (0 to 1) interleaves the sources according to their weights. Each
    source is within half a document of its budget, and uses all its documents before repeating any.

    ``tokens`` is the document size and defaults to the word count plus one end token. Null values and values
    below 1 count as 1, so null and empty texts are sampled normally. Rows with a null ``source`` form their
    own source. Duplicate rows are separate documents, each with its own sampling key. Sampling depends on
    the seed, ids and texts, but not on row order. No step holds more of a source than one block or
    a range of blocks.
    """
    token_count = (
        F.size(extract_words(sanitize_text())) + 1 if tokens is None else tokens
    )
    keyed_docs = nest_columns(
        docs,
        source=F.struct("source"),
        draw=F.xxhash64(F.lit(settings.seed), document_key()),
        tokens=F.greatest(token_count.cast("long"), F.lit(1)),
    )
    keyed_docs, sizes = _disambiguate_duplicates(keyed_docs)
    totals = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    max_source_tokens = totals.agg(F.max("tokens")).first()[0] or 1
    block_id = F.pmod(
        "draw", F.lit(math.ceil(max_source_tokens / settings.block_tokens))
    ).alias("lot")
    blocks = sizes.groupBy("source", block_id).agg(F.sum("tokens").alias("tokens"))
    block_epochs = _assign_block_epochs(
        blocks, add_temperature_weights(totals, settings), settings.seed
    )

    block_window = (
        Window.partitionBy("source", "lot")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = keyed_docs.select("*", block_id).withColumn(
        "middle", F.sum("tokens").over(block_window) - F.col("tokens") / 2
    )
    doc_epochs = with_midpoints.join(block_epochs, ["source", "lot"]).select(
        "row", "middle", F.inline("visits")
    )
    progress = (F.col("before") + F.col("middle")) / F.col("budget")
    return unnest_columns(
        doc_epochs.filter(progress < 1), epoch=F.col("epoch"), progress=progress
    )
