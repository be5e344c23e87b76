"""Test exact matching of license names and fuzzy matching of license notices."""

from difflib import SequenceMatcher

from rollvault.llm import queries
from rollvault.llm.license_templates import NOTICES, Template
from rollvault.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_matches_sql,
    documents,
    normalize_texts_by_id,
    sample_dir,
)
from tests.support.tables import assert_rows

NOTICE_WORDS = {template.label: template.text.split() for template in NOTICES}


def scan_matches(spark, texts, *options):
    scanned = scan_licenses(documents(spark, list(enumerate(texts))), *options)
    return [row.matches for row in scanned.orderBy("doc_id").collect()]


def reference_matches(words, templates):
    """Yield every occurrence of an exact template, and fuzzy matches scored on runs of three or more shared words."""
    for template_id, (label, text, exact) in enumerate(templates):
        template_words = text.split()
        if exact:
            positions = [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(template_words)] == template_words
            ]
            yield from (
                (pos, pos + len(template_words), label, template_id, 1.0)
                for pos in positions
            )
            continue
        blocks = SequenceMatcher(
            None, words, template_words, autojunk=False
        ).get_matching_blocks()
        if runs := [run for run in blocks if run.size >= 3]:
            start, end = runs[0].a, runs[-1].a + runs[-1].size
            if (
                score := sum(run.size for run in runs)
                / max(len(template_words), end - start)
            ) >= 0.7:
                yield start, end, label, template_id, score


def test_spans_and_scores_match_reference_alignment(spark):
    # The notice and phrases are synthetic test data, and their copies are modified on purpose.
    generator = TextGenerator(2)
    notice = [f"term{i}" for i in range(60)]
    texts = []
    phrases = [
        Template(phrase, phrase, exact=True)
        for phrase in ("ka lo", "lo ka lo", "ka ka lo ka lo")
    ]
    templates = [Template("notice", " ".join(notice)), *phrases]
    for num_edits in list(range(20)) * 10:
        words = notice.copy()
        for pos in generator.choices(range(len(notice)), k=num_edits):
            words[pos : pos + generator.randint(0, 2)] = generator.words(
                generator.randint(0, 2)
            )
        texts.append(
            generator.choices(["ka", "lo"], k=generator.randint(0, 20)) + words
        )
    expected = [sorted(reference_matches(words, templates)) for words in texts]
    num_detected = sum(
        match[2] == "notice" for matches in expected for match in matches
    )
    assert min(num_detected, len(texts) - num_detected) > len(texts) / 5
    assert scan_matches(spark, map(" ".join, texts), templates) == expected


def test_score_ties_prefer_longer_then_later_notice(spark):
    templates = [
        Template("first", "a b c d e"),
        Template("second", "a b c d e"),
        Template("short", "b c d"),
    ]
    assert scan_matches(spark, ["a b c d e"], templates) == [[(0, 5, "second", 1, 1.0)]]


def test_counts_every_occurrence_of_base_license_names(spark, tmp_path):
    texts = [
        "MIT-License, mit_license\nMIT\tLICENSE",
        "the GNU Lesser General Public License or Apache License",
        "admit license, mit licenses, mit élicense, MİT License, general public, general mit",
        "word " * 100_000 + "mit license",
    ]
    documents(spark, [*enumerate(texts), (4, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.license_scan(spark, str(tmp_path)),
        [
            (0, 6, 3, 0, 4, "mit", "mit", 1.0),
            (1, 9, 2, 3, 7, "apache,gpl", "apache,gpl,lgpl", 1.0),
            (2, 12, 0, None, None, "", "", 0.0),
            (3, 100_002, 1, 100_000, 100_000, "mit", "mit", 1.0),
            (4, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_matches_notices_across_adjacent_alignment_diagonals(spark):
    generator = TextGenerator(0)
    mit = NOTICE_WORDS["mit"]
    # These notices are modified and reordered on purpose.
    edited_words = [
        *mit[:20],
        "and",
        "its",
        "heirs",
        *mit[20:50],
        *mit[52:70],
        "changed",
        *mit[71:],
    ]
    reordered_words = [
        word
        for start in range(0, len(mit), 12)
        for word in mit[start + 6 : start + 12] + mit[start : start + 6]
    ]
    texts = [
        [*generator.words(10), *mit],
        edited_words,
        mit + mit,
        mit[:30],
        reordered_words,
    ]
    exact, edited, repeated, truncated, reordered = scan_matches(
        spark, map(" ".join, texts), NOTICES
    )

    assert [(match.label, match.start, match.score) for match in exact] == [
        ("mit", 10, 1.0)
    ]
    length = exact[0].end - exact[0].start
    assert [(match.start, match.end) for match in edited] == [(0, length + 1)]
    assert 0.9 < edited[0].score < 1
    assert [(match.start, match.score) for match in repeated] == [
        (0, 1.0),
        (length, 1.0),
    ]
    assert truncated == reordered == []


def test_each_notice_matches_only_its_own_label(spark):
    result = scan_matches(spark, map(" ".join, NOTICE_WORDS.values()), NOTICES)
    assert [[match.label for match in matches] for matches in result] == [
        [label] for label in NOTICE_WORDS
    ]


def test_matches_single_word_and_self_overlapping_templates(spark):
    templates = [
        Template("single", "wtfpl", exact=True),
        Template("echo", "la la la la", exact=True),
    ]
    (matches,) = scan_matches(spark, ["la la la la la WTFPL"], templates)
    assert [(match.label, match.start) for match in matches] == [
        ("echo", 0),
        ("echo", 1),
        ("single", 5),
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    scanned = scan_licenses(documents(spark, EDGE_CASE_TEXTS)).collect()
    assert sorted((row.doc_id, row.matches) for row in scanned) == [
        (doc_id, []) for doc_id in normalize_texts_by_id(EDGE_CASE_TEXTS)
    ]
    assert scan_matches(spark, []) == []


def test_base_license_occurrences_match_reference_sql(spark):
    assert_matches_sql(queries.license_scan(spark, sample_dir()), "base_license_places")
