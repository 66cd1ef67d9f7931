"""Rule-based quality filtering: compute text metrics once, then evaluate policies on a failure bitmask.

The ledger table stores each document's metrics and one failure bit per rule. It is much smaller than the
texts, so evaluating a new policy or a rule ablation takes only one pass over an integer column.
Only built-in Spark functions are used; no Python code runs on the executors.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    nest_columns,
    let,
    unnest_columns,
    sanitize_text,
    extract_words,
)
from tonnecast.session import materialize

_REPEAT_WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position determines its bit, so new rules must go at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "giant_word": "longest_word > 1000",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
}


def rules_to_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any rule in the ``fatal`` mask, or more than ``tolerated`` rules in the ``minor`` mask."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        within_tolerance = (
            F.bit_count(failures.bitwiseAND(self.minor)) <= self.tolerated
        )
        return (failures.bitwiseAND(self.fatal) == 0) & within_tolerance

    def without(self, rule: str) -> "Policy":
        return replace(
            self,
            fatal=self.fatal & ~rules_to_mask([rule]),
            minor=self.minor & ~rules_to_mask([rule]),
        )


BASE_POLICY = Policy(1, fatal=rules_to_mask(["too_few_words", "repeated_passages"]))
STANDARD_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | rules_to_mask(["many_symbols", "mostly_capitals", "few_letters", "stuttering"]),
    minor=rules_to_mask(["repeated_lines", "odd_word_length", "giant_word"]),
    tolerated=1,
)
STRICT_POLICY = Policy(3, fatal=rules_to_mask(RULES))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _repeated_window_starts(window_hashes: Column) -> Column:
    """Return the start positions of repeated windows, found by sorting the hashes and comparing neighbours."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (prev_window["hash"] == window["hash"]) | (
                next_window["hash"] == window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    windows = F.transform(
        window_hashes,
        lambda window_hash, start: F.struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )
    return let(F.sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(_REPEAT_WINDOW_WORDS), F.get(starts, index + 1) - start
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(window_hashes: Column) -> Column:
        return F.when(
            _count_duplicates(window_hashes) > 0,
            let(_repeated_window_starts(window_hashes), _count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the quality rules. Words are delimited by ASCII whitespace.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by five-word windows that occur more than once in the text, and
    ``n_doubled_words`` counts words equal to the preceding word.
    """

    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        remaining_chars = parts["rest"]
        word_chars = F.length(F.concat_ws("", words))
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_matching_chars(remaining_chars, "[#*$%&|<>]"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars
            - F.length(remaining_chars)
            + _count_matching_chars(remaining_chars, r"[\p{L}\p{M}]"),
            "n_capitals": _count_matching_chars(remaining_chars, r"\p{Lu}"),
            "longest_word": F.coalesce(
                F.array_max(F.transform(words, lambda word: F.length(word))), F.lit(0)
            ),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Unicode character classes are slow to match, so strip a-z and whitespace first.
    remaining_chars = F.regexp_replace(text, f"[{ascii_lowercase}{WHITE_SPACE}]+", "")
    return let(
        F.struct(
            extract_words(text).alias("words"),
            non_blank_lines.alias("lines"),
            remaining_chars.alias("rest"),
        ),
        build_metrics,
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    # The inline() generator acts as an optimizer barrier, so later filters and projections cannot recompute the metrics.
    with_metrics = nest_columns(docs).select(
        "row", F.inline(F.array(compute_quality_metrics(sanitize_text("row.text"))))
    )
    failure_bits = (
        F.when(F.expr(condition), rules_to_mask([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return with_metrics.withColumn(
        "failures", reduce(lambda mask, bit: mask.bitwiseOR(bit), failure_bits)
    )


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, quality metrics and ``failures`` bitmask, and return the stored table.

    The ledger is written to the new directory ``path``, or to a scratch table by default. Null or empty text has
    all-zero metrics and fails only ``too_few_words``. Duplicate rows each get their own entry.
    """
    ledger = (
        _evaluate_rules(docs.select("doc_id", "text"))
        .select("row.doc_id", "*")
        .drop("row")
    )
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Rules are evaluated per row, so no shuffle is needed."""
    return unnest_columns(_evaluate_rules(docs).filter(policy.keeps(F.col("failures"))))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from each policy ``version``.

    ``n_failed`` counts documents that fail the rule, and ``always_with`` is the bitmask of rules that all of
    them fail. ``n_kept`` counts documents that pass the policy. ``n_regained`` and ``words_regained`` count the
    additional documents and words that would pass without the rule. The ledger is pre-aggregated by
    failure mask. An empty ledger returns no rows.
    """
    failures = F.col("failures")
    mask_counts = ledger.groupBy(failures).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    ablations = (
        F.struct(
            F.lit(policy.version).alias("version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(rules_to_mask([rule])) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            (policy.without(rule).keeps(failures) & ~policy.keeps(failures)).alias(
                "regained"
            ),
        )
        for policy in policies
        for rule in RULES
    )
    return (
        mask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("version", "rule")
        .agg(
            F.expr("sum(IF(failed, n, 0)) AS n_failed"),
            F.expr(
                "coalesce(bit_and(failures) FILTER (WHERE failed), 0) AS always_with"
            ),
            F.expr("sum(IF(kept, n, 0)) AS n_kept"),
            F.expr("sum(IF(regained, n, 0)) AS n_regained"),
            F.expr("sum(IF(regained, words, 0)) AS words_regained"),
        )
    )
