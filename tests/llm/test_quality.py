"""Tests for quality metrics against a Python reference, and policies and ablations against stored bitmasks."""

import re
from collections import Counter

from pyspark.sql import functions as F

from rollvault.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sample_dir,
    query_sample_tables,
    split_words,
)
from tests.support.tables import assert_rows

BASE_MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_measurements(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_low_quality_texts(generator):
    """Map each rule name to a synthetic text that violates the rule."""
    return {
        "too_few_words": generator.text(19),
        "repeated_passages": " ".join([generator.text(30)] * 2),
        "repeated_lines": "\n".join(
            line for _ in range(10) for line in ("buy it now", generator.text(3))
        ),
        "many_symbols": " | ".join(generator.words(60)),
        "few_letters": " ".join(str(number) for number in range(1000, 1060)),
        "shouting": generator.text(60).upper(),
        "odd_words": " ".join("".join(generator.words(10)) for _ in range(60)),
        "mostly_bullets": "\n".join(f"- {generator.text(6)}" for _ in range(10)),
        "many_cut_lines": "\n".join(f"{generator.text(6)}..." for _ in range(10)),
        "stuttering": " ".join(word for word in generator.words(12) for _ in range(5)),
        "short": generator.text(49),
        "very_long": generator.text(100_001),
    }


def test_measurements_match_reference(spark):
    generator = TextGenerator(0)
    texts = [
        *make_low_quality_texts(generator).values(),
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n \n \nx",
        "a\x1cb\x85c\vd",
        "a b c d",
        "a b c d",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS]
    ledger_df = quality.build_quality_ledger(documents(spark, rows))
    assert_rows(
        ledger_df.select("doc_id", *BASE_MEASUREMENTS),
        [(doc_id, *reference_measurements(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_violations_and_passes_clean_prose(spark):
    generator = TextGenerator(1)
    texts = make_low_quality_texts(generator) | {"prose": generator.sentences(8)}
    ledger_df = quality.build_quality_ledger(
        documents(spark, list(texts.items()), "name string, text string")
    )
    failed_rules = dict(
        quality.apply_policy(ledger_df, quality.STRICT)
        .select("name", "failed_rules")
        .collect()
    )
    assert failed_rules.pop("prose") == []
    assert [name for name in quality.RULES if name not in failed_rules[name]] == []
    assert len({rule.bit for rule in quality.RULES.values()}) == len(quality.RULES)


def test_ablation_matches_policy_with_rule_removed(spark, tmp_path):
    texts = [
        text
        for seed in range(2)
        for text in make_low_quality_texts(TextGenerator(seed)).values()
    ]
    evaluated_df = quality.build_quality_ledger(
        documents(spark, list(enumerate(texts)))
    )
    evaluated_df.drop("text").write.parquet(f"{tmp_path}/ledger")
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    ablations = {
        row.rule: row
        for row in quality.compute_rule_ablations(ledger_df, [quality.STRICT]).collect()
    }
    for name in quality.STRICT.rules:
        ablated_policy = quality.Policy(
            "trial", tuple(set(quality.STRICT.rules) - {name})
        )
        recovered = (
            ledger_df.where(ablated_policy.keeps() & ~quality.STRICT.keeps())
            .select("n_words")
            .collect()
        )
        assert ablations[name].recovered_docs == len(recovered)
        assert ablations[name].recovered_words == sum(row.n_words for row in recovered)
    assert ablations["too_few_words"].implied == 1 << quality.RULES["short"].bit


def test_policy_filter_evaluates_measurement_udf_once(spark, capsys):
    quality.build_quality_ledger(documents(spark, [(1, "text")])).where(
        quality.STANDARD.keeps()
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = quality.build_quality_ledger(documents(spark, []))
    assert (
        quality.apply_policy(ledger_df).collect()
        == quality.compute_rule_ablations(ledger_df).collect()
        == []
    )


def test_query_matches_reference_and_labels(spark):
    result_df = queries.quality_rules(spark, sample_dir())
    metrics_by_id = {
        doc_id: reference_measurements(text)
        for doc_id, text in query_sample_tables("SELECT doc_id, text FROM documents")[1]
    }
    expected = [
        (doc_id, *metrics, metrics[0] < 20 or 100 * metrics[-1] > 30 * metrics[0])
        for doc_id, metrics in metrics_by_id.items()
    ]
    assert_rows(result_df.select("doc_id", *BASE_MEASUREMENTS, "base_failed"), expected)
    assert result_df.where("base_failed and kept").isEmpty()

    labelled_df = result_df.where("not base_failed").join(
        spark.read.parquet(f"{sample_dir()}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.02


def test_ablation_counts_match_failure_bitmasks_on_sample(spark):
    results = queries.quality_rules(spark, sample_dir()).collect()
    mask_counts = Counter(row.failures & quality.STANDARD.mask for row in results)
    bits = {name: 1 << quality.RULES[name].bit for name in quality.STANDARD.rules}
    failure_counts = {
        name: sum(count for mask, count in mask_counts.items() if mask & bit)
        for name, bit in bits.items()
    }
    ablations_df = queries.quality_rule_ablations(spark, sample_dir())
    ablations_df = ablations_df.where(F.col("policy") == quality.STANDARD.version)
    expected = [
        (name, failure_counts[name], mask_counts[bit]) for name, bit in bits.items()
    ]
    assert_rows(ablations_df.select("rule", "failing_docs", "recovered_docs"), expected)
