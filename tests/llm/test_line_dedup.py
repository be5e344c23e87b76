"""Tests for line, paragraph and word span deduplication."""

import re
import string
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollvault.llm import arrays, queries
from rollvault.llm.line_dedup import remove_repeated_units
from rollvault.llm.signatures import hash_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    normalize_texts_by_id,
    sample_dir,
    query_sample_tables,
    split_words,
)

NO_PUNCTUATION = str.maketrans(dict.fromkeys(string.punctuation, " "))


def run_line_dedup(spark, rows, *args, **kwargs):
    result_df = remove_repeated_units(documents(spark, rows), *args, **kwargs)
    return {row.doc_id: row.text for row in result_df.collect()}


def reference_line_dedup(rows):
    seen, result = set(), {}
    for doc_id, text in normalize_texts_by_id(rows).items():
        result[doc_id], is_duplicate = "", False
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            if words := tuple(split_words(line.lower().translate(NO_PUNCTUATION))):
                is_duplicate = words in seen
                seen.add(words)
            result[doc_id] += "" if is_duplicate else line
    return result


def split_lines_and_spans(data):
    """Return the words and byte range of each line and winnowed span. Hashes are only used to select spans."""
    matches = list(
        re.finditer(rb"[^\s%s]+" % re.escape(string.punctuation).encode(), data)
    )
    words = [match[0].decode().lower() for match in matches]
    starts = [match.start() for match in matches]
    by_line = groupby(range(len(words)), lambda i: data.rfind(b"\n", 0, starts[i]) + 1)
    line_words = {start: tuple(words[i] for i in indices) for start, indices in by_line}
    lines = [
        (line_words[start], start, end)
        for start, end in pairwise([*line_words, len(data)])
    ]
    if len(words) < 35:
        return lines, []
    hashes = (arrays.hash_windows(hash_terms(pa.array(words)), 20) >> 32).tolist()
    selected = sorted(
        {min(range(i, i + 16), key=hashes.__getitem__) for i in range(len(hashes) - 15)}
    )
    starts.append(len(data))
    return lines, [
        (tuple(words[i : i + 20]), starts[i], starts[i + 20]) for i in selected
    ]


def reference_passage_dedup(rows):
    seen, result = set(), {}
    for doc_id, text in normalize_texts_by_id(rows).items():
        data, removed = text.encode(), set()
        for unit_type, units in enumerate(split_lines_and_spans(data)):
            run_start, run_end, run_words = 0, -1, 0
            for words, start, end in units:
                if (unit_type, words) in seen:
                    if start > run_end:
                        run_start, run_words = start, 0
                    run_end, run_words = end, run_words + len(words)
                    removed.update(range(run_start, run_end) if run_words >= 20 else [])
                seen.add((unit_type, words))
        result[doc_id] = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        ).decode()
    return result


def test_substring_dedup_matches_reference_on_sample(spark):
    rows = query_sample_tables("SELECT doc_id, text FROM documents")[1]
    actual = (
        queries.substring_dedup(spark, sample_dir()).select("doc_id", "text").collect()
    )
    assert dict(actual) == reference_passage_dedup(rows) != dict(rows)


def test_dedup_of_passages_and_consecutive_short_lines_matches_reference(spark):
    generator = TextGenerator(3)
    parts = [
        generator.text(generator.choice([3, 8, 19, 20, 50])) + generator.choice(" \n\n")
        for _ in range(40)
    ]
    rows = list(
        enumerate(
            "".join(generator.choices(parts, k=6)) + generator.text(5)
            for _ in range(80)
        )
    )
    assert run_line_dedup(spark, rows) == reference_passage_dedup(rows)


def test_keeps_first_occurrence_of_duplicate_lines(spark):
    generator = TextGenerator(0)
    lines = [generator.text(generator.randint(1, 30)) for _ in range(60)] + [
        "",
        " ",
        "---",
    ]
    formatters = [str, str.upper, "  {}!\r".format]
    texts = [
        "\n".join(
            generator.choice(formatters)(line) for line in generator.choices(lines, k=6)
        )
        for _ in range(40)
    ]
    rows = [
        *enumerate([*texts, "\n".join([generator.text(60_000)] * 2)]),
        *EDGE_CASE_TEXTS,
    ]
    assert run_line_dedup(spark, rows, ["line"], 1) == reference_line_dedup(rows) | {
        9003: None
    }


def test_line_dedup_matches_reference_on_sample(spark):
    actual = (
        queries.repeated_line_dedup(spark, sample_dir())
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual) == reference_line_dedup(
        query_sample_tables("SELECT doc_id, text FROM documents")[1]
    )


def test_removes_long_duplicate_passages_and_keeps_short_phrases(spark):
    generator = TextGenerator(1)
    passage = generator.sentences(6)
    short_lines = "\n".join(generator.text(4) for _ in range(8))
    unique_texts = [generator.sentences(3) for _ in range(8)]
    rows = [
        (
            1,
            f"{unique_texts[0]}\n{passage}\n{short_lines}\n{unique_texts[1]}\nAll rights reserved.",
        ),
        (2, f"{unique_texts[2]}\n{passage}\n{unique_texts[3]}\nAll rights reserved."),
        (4, f"{unique_texts[6]}\n{short_lines}\n{unique_texts[7]}"),
        (5, passage),
    ]
    assert run_line_dedup(spark, rows) == {
        1: rows[0][1],
        2: f"{unique_texts[2]}\n{unique_texts[3]}\nAll rights reserved.",
        4: f"{unique_texts[6]}\n{unique_texts[7]}",
        5: "",
    }


def test_detects_all_long_duplicate_passages_mid_line(spark):
    def make_numbered_words(prefix, text_id, count):
        return " ".join(f"{prefix}{text_id}w{i}" for i in range(count))

    sizes = range(35, 135)
    rows = [
        (
            n,
            f"{make_numbered_words('a', n, 9)} {make_numbered_words('İ', n, n)} {make_numbered_words('b', n, 9)}",
        )
        for n in sizes
    ]
    rows += [
        (
            1000 + n,
            f"{make_numbered_words('c', n, 7)} {make_numbered_words('İ', n, n)} {make_numbered_words('d', n, 7)}",
        )
        for n in sizes
    ]
    deduped = run_line_dedup(spark, rows)
    for n in sizes:
        assert deduped[n] == dict(rows)[n]
        assert deduped[1000 + n].startswith(make_numbered_words("c", n, 7)) and deduped[
            1000 + n
        ].endswith(make_numbered_words("d", n, 7))
        remaining = [
            int(position) for position in re.findall(r"İ\d+w(\d+)", deduped[1000 + n])
        ]
        assert (
            all(position < 15 or position >= n - 15 for position in remaining)
            and len(remaining) <= n - 20
        )


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [(1, "one two\nthree\n\nfour"), (2, "five\n \nOne\ntwo three.\n\nfour\nsix")]
    assert run_line_dedup(spark, rows, ["paragraph"], 1)[2] == "five\n \nfour\nsix"


def test_keeps_best_ranked_duplicate(spark):
    rank = F.when(F.col("doc_id") > 1, F.lit(7))
    assert run_line_dedup(
        spark, [(1, "same"), (2, "same"), (3, "same")], min_words=1, rank=rank
    ) == {1: "", 2: "same", 3: ""}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "...")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert run_line_dedup(spark, rows) == dict(rows)


def test_removed_offsets_reproduce_deduplicated_text(spark):
    originals = dict(query_sample_tables("SELECT doc_id, text FROM documents")[1])
    result = queries.substring_dedup(spark, sample_dir()).collect()
    assert len(result) == len(originals)
    assert 0 < sum(bool(row.removed) for row in result) < len(result) / 3
    for row in result:
        data = bytearray(originals[row.doc_id].encode())
        for start, end in reversed(row.removed):
            del data[start:end]
        assert data.decode() == row.text
        assert row.n_removed == len(originals[row.doc_id].encode()) - len(data)
