"""Score texts for toxicity using fuzzy lexicon matching and context cues.

Every word that matches a term is a hit. The rarer the match is in clean text, the higher its weight, and a context
window determines whether it is quoted, reported speech or directed at the reader. Each hit starts a fixed-length
passage, and a text is scored by its most toxic passage, regardless of how much clean text surrounds it.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnecast.llm.batches import (
    WordCache,
    map_text_batches,
    lengths_to_offsets,
    broadcast_model,
    split_words,
)
from tonnecast.llm.columns import sanitize_text
from tonnecast.llm.lexicon import MAX_EDIT_DISTANCE, Lexicon, Term

# Word separators, leading and trailing punctuation to strip, and leetspeak substitutions.
_SEPARATORS = b".,;:?()[]{}<>/\\|-_=+&%#~^"
_EDGE_PUNCTUATION = "!*\"'`«»„“”‘’¡¿…"
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Cue words for reported speech and second-person address in English, French, German and Spanish.
_REPORTED_SPEECH_PATTERN = (
    "said|says|called|calls|wrote|quoted|word|term|slur|insult|dit|écrit|traité|mot|"
    "sagte|schrieb|nannte|wort|dijo|escribió|llamó|palabra"
)
_SECOND_PERSON_PATTERN = "you|your|you['’]?re|yourself|toi|vous|bist|dich|dein|usted|tú"

_OPENS, _CLOSES, _REPORTS, _ADDRESSES = 1, 2, 4, 8
_CUE_PATTERNS = {
    _OPENS: "^[«„‘]|^[\"'“].",
    _CLOSES: "[\"'»“”’]!*$",
    _REPORTS: f"^({_REPORTED_SPEECH_PATTERN})$",
    _ADDRESSES: f"^({_SECOND_PERSON_PATTERN})!*$",
}

FEATURES = ("strongest", "ln(1 + evidence)")


@dataclass(frozen=True)
class ContextConfig:
    """Context multipliers for hit weights, plus window sizes and passage length in words."""

    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 1.5
    quote_window: int = 30
    cue_window: int = 3
    passage_words: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its weights.

    ``rarity[term, edits]`` is the match rate per toxic document divided by the match rate per clean word.
    ``ordinary`` is an allowlist of clean words that happen to fuzzy-match a term. ``coefficients`` holds
    the intercept followed by one weight for each of ``FEATURES``.
    """

    lexicon: Lexicon
    rarity: np.ndarray
    ordinary: Sequence[str] = ()
    coefficients: Sequence[float] = (-5.0, 0.5, 1.5, 0.0)
    context: ContextConfig = ContextConfig()

    @staticmethod
    def of_words(
        words: Iterable[str], allowlist: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a curated list of lowercase abusive words, for use without labels."""
        lexicon = Lexicon(map(Term, words))
        rarity_by_edits = [
            10.0 ** (7 - edits) for edits in range(MAX_EDIT_DISTANCE + 1)
        ]
        return ToxicityModel(
            lexicon, np.tile(rarity_by_edits, (len(lexicon.terms), 1)), allowlist
        )

    def describe(self, tokens: pa.Array) -> pa.StructArray:
        """Return each token's highest match ``rarity`` (0 if unmatched) and its ``cues`` bitmask."""
        words = normalize_tokens(tokens)
        rarity = np.zeros(len(words), dtype=np.float32)
        for term, edits, match_idx in self.lexicon.matches(
            words.to_numpy(zero_copy_only=False)
        ):
            rarity[match_idx] = np.maximum(rarity[match_idx], self.rarity[term, edits])
        rarity[
            pc.is_in(words, pa.array(self.ordinary, pa.string())).to_numpy(
                zero_copy_only=False
            )
        ] = 0

        cues = np.zeros(len(tokens), dtype=np.uint8)
        for bit, pattern in _CUE_PATTERNS.items():
            cues[
                pc.match_substring_regex(tokens, pattern).to_numpy(zero_copy_only=False)
            ] |= bit
        return pa.StructArray.from_arrays([rarity, cues], ["rarity", "cues"])

    def score(self) -> Column:
        intercept, *weights = self.coefficients
        logit = sum(
            (weight * F.expr(feature) for weight, feature in zip(weights, FEATURES)),
            F.lit(intercept),
        )
        return 1 / (1 + F.exp(-logit))


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased tokens, with quotation marks preserved, and the token count of each text."""
    lowered = pc.utf8_lower(texts)
    validity, offsets, data = lowered.buffers()
    delimited = bytes(data or b"").translate(
        bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    )
    return split_words(
        pa.Array.from_buffers(
            lowered.type, len(lowered), [validity, offsets, pa.py_buffer(delimited)]
        )
    )


def normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from tokens and decode leetspeak."""
    words = pc.utf8_trim(tokens, _EDGE_PUNCTUATION)
    has_leet_chars = pc.match_substring_regex(words, f"[{''.join(_LEETSPEAK_MAP)}]")
    is_leetspeak = pc.and_(has_leet_chars, pc.utf8_is_lower(words))
    decoded = words.filter(is_leetspeak)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(words, is_leetspeak, decoded)


def _compute_context_factors(
    hits: np.ndarray,
    cues: np.ndarray,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    context: ContextConfig,
) -> np.ndarray:
    """Compute each hit's weight multiplier from nearby cues in its text, tokens ``first_idx`` to ``last_idx``."""

    def find_cues(cue: int) -> np.ndarray:
        return np.concatenate([[-math.inf], np.flatnonzero(cues & cue), [math.inf]])

    def dist_to_prev(cue: int, start: np.ndarray) -> np.ndarray:
        nearest = (positions := find_cues(cue))[
            np.searchsorted(positions, start, "right") - 1
        ]
        return np.where(nearest >= first_idx, hits - nearest, math.inf)

    def dist_to_next(cue: int) -> np.ndarray:
        nearest = (positions := find_cues(cue))[np.searchsorted(positions, hits)]
        return np.where(nearest <= last_idx, nearest - hits, math.inf)

    open_dist = dist_to_prev(_OPENS, hits)
    quoted = (np.maximum(open_dist, dist_to_next(_CLOSES)) <= context.quote_window) & (
        open_dist < dist_to_prev(_CLOSES, hits - 1)
    )
    addressed = (
        np.minimum(dist_to_prev(_ADDRESSES, hits), dist_to_next(_ADDRESSES))
        <= context.cue_window
    )
    reported = dist_to_prev(_REPORTS, hits - 1) <= context.cue_window
    base_factors = np.select(
        [quoted, addressed], [context.quoted, context.addressed], 1.0
    )
    return base_factors * np.where(reported, context.reported, 1.0)


def compute_hit_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, n_words, n_hits, strongest, evidence`` for each row.

    ``strongest`` is the maximum hit weight, and ``evidence`` is the maximum sum of hit weights in any passage.
    """
    token_cache_bc = broadcast_model(docs.sparkSession, WordCache(model.describe))
    context = model.context

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, n_words = tokenize(batch["text"])
        rarity, cues = (
            field.to_numpy() for field in token_cache_bc.value(tokens).flatten()
        )
        hits = np.flatnonzero(rarity)
        offsets = lengths_to_offsets(n_words)
        doc_idx = np.searchsorted(offsets, hits, "right") - 1
        factors = _compute_context_factors(
            hits, cues, offsets[doc_idx], offsets[doc_idx + 1] - 1, context
        )
        weights = np.log1p(rarity[hits].astype(float) / context.passage_words) * factors
        ends = hits.searchsorted(
            np.minimum(hits + context.passage_words, offsets[doc_idx + 1])
        )
        # Sum each passage separately: with a cumulative sum, rounding would depend on other texts in the batch.
        passage_sums = np.add.reduceat(
            np.append(weights, 0), np.column_stack([np.arange(len(hits)), ends]).ravel()
        )[::2]
        strongest, evidence = np.zeros((2, len(batch)))
        np.maximum.at(strongest, doc_idx, weights)
        np.maximum.at(evidence, doc_idx, passage_sums)
        columns = [
            batch["doc_id"],
            n_words,
            np.bincount(doc_idx, minlength=len(batch)),
            strongest,
            evidence,
        ]
        return pa.record_batch(
            columns, ["doc_id", "n_words", "n_hits", "strongest", "evidence"]
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_text_batches(
        texts,
        featurize_batch,
        "doc_id long, n_words long, n_hits long, strongest double, evidence double",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``compute_hit_features`` columns plus a ``score`` from 0 to 1 that depends only on the text.

    All rows, including duplicates, are scored in one pass without a shuffle. Null or empty texts have no hits
    and get the model's base rate. Long texts are not truncated, and length itself does not affect the score.
    Other columns are ignored.
    """
    return compute_hit_features(docs, model).withColumn("score", model.score())
