"""Rule-based quality filtering: compute metrics and evaluate rules once per text, then apply any policy.

The quality ledger stores each text's metrics and a bitmask of its failed rules. A policy is a set of rules, so
applying one, comparing versions or running rule ablations only takes bitwise operations on the stored masks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.llm import arrays
from rollvault.llm.frames import text_or_empty, expand_struct

WINDOW_WORDS = 8

# Metrics that count regex matches. Only a line feed terminates a line.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
    "n_bullet_lines": r"\n *[-*•] ",
    "n_cut_lines": r"(?:\.\.\.|…)\r?\n",
}
_WORD_METRICS = ("n_words", "word_chars", "n_repeat_words", "n_echo_words")
_STRUCTURE_METRICS = (*_WORD_METRICS, "n_lines", "n_dup_lines", "n_dup_line_words")
METRICS = (*_STRUCTURE_METRICS, *_PATTERNS)


class Rule(NamedTuple):
    """A quality check. Its bit position is persisted in ledgers and must never be reused for another rule."""

    bit: int
    fails: Callable[[Mapping[str, Column]], Column]


RULES = {
    "too_few_words": Rule(0, lambda df: df["n_words"] < 20),
    "repeated_passages": Rule(
        1, lambda df: 100 * df["n_repeat_words"] > 30 * df["n_words"]
    ),
    "repeated_lines": Rule(
        2, lambda df: 100 * df["n_dup_line_words"] > 30 * df["n_words"]
    ),
    "many_symbols": Rule(3, lambda df: 100 * df["n_symbols"] > 25 * df["n_words"]),
    "few_letters": Rule(
        4, lambda df: 100 * df["n_non_letters"] > 40 * df["word_chars"]
    ),
    "shouting": Rule(
        5,
        lambda df: 100 * df["n_capitals"]
        > 40 * (df["word_chars"] - df["n_non_letters"]),
    ),
    "odd_words": Rule(
        6, lambda df: ~df["word_chars"].between(2 * df["n_words"], 20 * df["n_words"])
    ),
    "mostly_bullets": Rule(
        7, lambda df: 100 * df["n_bullet_lines"] > 90 * df["n_lines"]
    ),
    "many_cut_lines": Rule(8, lambda df: 100 * df["n_cut_lines"] > 30 * df["n_lines"]),
    "short": Rule(9, lambda df: df["n_words"] < 50),
    "very_long": Rule(10, lambda df: df["n_words"] > 100_000),
    "stuttering": Rule(11, lambda df: 100 * df["n_echo_words"] > 30 * df["n_words"]),
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a text must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << RULES[name].bit for name in self.rules})

    def keeps(self) -> Column:
        """Return a predicate for ledger rows that pass every rule in the policy."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "repeated_lines",
        "stuttering",
        "many_symbols",
        "few_letters",
        "shouting",
        "odd_words",
    ),
)
STRICT = Policy(
    "strict-1",
    (*STANDARD.rules, "mostly_bullets", "many_cut_lines", "short", "very_long"),
)


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Add the :data:`METRICS` for each row's ``text`` and a ``failures`` bitmask of the rules it fails.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an
    earlier line, ``n_repeat_words`` counts words in any 8-gram that occurs more than once in the text, and
    ``n_echo_words`` counts words equal to the next word.

    Rows are evaluated independently, so duplicates and null ids get no special handling. Null text counts as
    zero words. Existing columns with the same names as the output columns are overwritten.
    """
    structure = F.arrow_udf(
        _compute_structure_metrics,
        ", ".join(f"{name} long" for name in _STRUCTURE_METRICS),
    )("text")
    padded_text = F.concat(F.lit("\n"), text_or_empty(), F.lit("\n"))
    pattern_counts = [
        F.regexp_count(padded_text, F.lit(pattern)).cast("long").alias(name)
        for name, pattern in _PATTERNS.items()
    ]
    metrics = F.struct(
        *(structure[name].alias(name) for name in _STRUCTURE_METRICS), *pattern_counts
    )
    ledger = expand_struct(docs.drop(*METRICS), metrics)
    failure_bits = [
        F.when(rule.fails(ledger), 1 << rule.bit).otherwise(0)
        for rule in RULES.values()
    ]
    return ledger.withColumn("failures", sum(failure_bits, F.lit(0).cast("long")))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the names of each row's ``failed_rules``."""
    name_exprs = [
        F.when(_has_failure_bit(RULES[name].bit), name) for name in policy.rules
    ]
    failed_rules = F.array_compact(F.array(*name_exprs).cast("array<string>"))
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE, STANDARD, STRICT)
) -> DataFrame:
    """For each policy and rule, count the rejected documents and those recovered by removing the rule.

    Returns ``policy``, ``rule``, ``failing_docs``, ``recovered_docs``, ``recovered_words`` and ``implied``, a
    bitmask of the policy's other rules that every failing document also fails (null if no documents fail).
    """
    mask_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version),
            F.lit(name),
            F.lit(policy.mask),
            F.lit(1 << RULES[name].bit),
        )
        for policy in policies
        for name in policy.rules
    ]
    exploded = mask_counts.select(
        "*", F.inline(F.array(*policy_rules)).alias("policy", "rule", "mask", "own")
    )
    failed_mask = F.col("failures").bitwiseAND(F.col("mask"))
    rule_mask = F.col("own")
    fails_rule = failed_mask.bitwiseAND(rule_mask) != 0
    return exploded.groupBy("policy", "rule").agg(
        F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
        F.sum(F.when(failed_mask == rule_mask, F.col("docs")).otherwise(0)).alias(
            "recovered_docs"
        ),
        F.sum(F.when(failed_mask == rule_mask, F.col("words")).otherwise(0)).alias(
            "recovered_words"
        ),
        F.bit_and(F.when(fails_rule, failed_mask.bitwiseXOR(rule_mask))).alias(
            "implied"
        ),
    )


def _has_failure_bit(bit: int) -> Column:
    return F.bit_get("failures", F.lit(bit)) == 1


def _compute_structure_metrics(column: pa.Array) -> pa.Array:
    batches = [
        _count_structure(arrays.to_text_buffer(column[rows]))
        for rows in arrays.iter_batch_slices(column)
    ]
    return pa.StructArray.from_arrays(
        [np.concatenate(counts) for counts in zip(*batches)], _STRUCTURE_METRICS
    )


def _count_structure(texts: arrays.TextBuffer) -> tuple[np.ndarray, ...]:
    """Return the word and line metrics for each text, in ``_STRUCTURE_METRICS`` order."""
    words = arrays.split(texts)
    lines = arrays.split(texts, b"\n")
    continuation_bytes = np.diff(
        np.searchsorted(np.flatnonzero(texts.data >> 6 == 2), texts.offsets)
    )

    hashes = arrays.hash_byte_ranges(texts.data, words)
    bigram_starts, _ = arrays.window_starts(words.offsets, 2)
    adjacent_duplicates = bigram_starts[
        hashes[bigram_starts] == hashes[bigram_starts + 1]
    ]
    starts, offsets = arrays.window_starts(words.offsets, WINDOW_WORDS)
    window_hashes = arrays.hash_windows(hashes, WINDOW_WORDS)[starts]
    repeat_starts = starts[
        np.concatenate(_find_duplicate_pairs(window_hashes, offsets))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for word_offset in range(WINDOW_WORDS):
        is_repeated[repeat_starts + word_offset] = True

    words_per_line = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts
    )
    duplicate_lines, _ = _find_duplicate_pairs(
        arrays.hash_byte_ranges(texts.data, lines), lines.offsets
    )
    duplicate_line_words = np.zeros_like(words_per_line)
    duplicate_line_words[duplicate_lines] = words_per_line[duplicate_lines]

    def sum_per_text(values: np.ndarray, ranges: arrays.ByteRanges) -> np.ndarray:
        return np.diff(arrays.counts_to_offsets(values)[ranges.offsets])

    return (
        np.diff(words.offsets),
        sum_per_text(words.ends - words.starts, words) - continuation_bytes,
        sum_per_text(is_repeated, words),
        np.diff(np.searchsorted(adjacent_duplicates, words.offsets)),
        sum_per_text(words_per_line > 0, lines),
        sum_per_text(duplicate_line_words > 0, lines),
        sum_per_text(duplicate_line_words, lines),
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes within each text (all but one per group) and of a match for each."""
    keys = hashes + arrays.mix64(arrays.segment_ids(offsets))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~arrays.run_start_mask(keys[order]))
    return order[duplicates], order[duplicates - 1]
