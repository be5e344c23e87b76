"""Tests that released statistics are exact or, for approximations, within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from statistics import correlation, fmean

import pytest

from rollvault import Key, Secret
from rollvault.jobs import audits, releases, reports
from tests.support.campus import TERM_START, grade
from tests.support.cipher import WRONG_KEY
from tests.support.tables import (
    assert_rows,
    within_clearance,
    average,
    group_by,
    normal,
    readable_grade_values,
)

OTHER_SECRET = Secret(b"another made-up secret")


def group_by_course(rows):
    return group_by(rows, lambda row: row.course_id)


def test_course_averages(spark, data):
    eligible = {
        course: rows
        for course, rows in group_by_course(data.grades).items()
        if len(rows) >= 3
    }
    expected = [(course, average(rows), len(rows)) for course, rows in eligible.items()]
    assert_rows(releases.safe_course_averages(spark, data.path), expected)
    wrong_key_result = releases.safe_course_averages(
        spark, data.path, key=Key(WRONG_KEY)
    )
    assert_rows(
        wrong_key_result,
        [(course, None, len(rows)) for course, rows in eligible.items()],
    )


def test_average_rounds_half_away_from_zero(spark, campus):
    values = [
        (1, "0.01"),
        (2, "-0.01"),
        *((course, "0.00") for course in (1, 2) for _ in range(31)),
    ]
    data = campus(
        grades=[grade(grade_id, 1, *entry) for grade_id, entry in enumerate(values)]
    )
    expected = [(1, Decimal("0.000313"), 32), (2, Decimal("-0.000313"), 32)]
    assert_rows(releases.safe_course_averages(spark, data.path, min_rows=32), expected)
    assert_rows(releases.safe_course_averages(spark, data.path, min_rows=33), [])


def test_average_cube(spark, data):
    departments = {
        student.student_id: normal(student.department) for student in data.student
    }
    groups = (
        group_by(
            data.grades,
            lambda g: ("course_department", g.course_id, departments.get(g.student_id)),
        )
        | group_by(data.grades, lambda g: ("course", g.course_id, None))
        | group_by(
            data.grades, lambda g: ("department", None, departments.get(g.student_id))
        )
        | group_by(data.grades, lambda g: ("all", None, None))
    )
    expected = [
        (*group, len(rows), average(rows))
        for group, rows in groups.items()
        if len(rows) >= 3
    ]
    assert_rows(releases.safe_average_cube(spark, data.path), expected)


def test_grade_bands(spark, data):
    expected = []
    for course, rows in group_by_course(
        g for g in data.grades if g.is_published
    ).items():
        counts = Counter(
            min(90, max(0, int(value) // 10 * 10))
            for value in readable_grade_values(rows)
        )
        if counts.total() < 3:
            continue
        suppressed = {band for band, count in counts.items() if count < 3}
        if len(suppressed) == 1:
            suppressed.add(
                min(set(counts) - suppressed, key=lambda band: (counts[band], band))
            )
        expected += [
            (course, b, b in suppressed, None if b in suppressed else count)
            for b, count in counts.items()
        ]
    assert_rows(releases.safe_grade_bands(spark, data.path), expected)


def test_quartiles_are_actual_grades_within_rank_error_bound(spark, data):
    sorted_grades = {
        course: sorted(readable_grade_values(rows))
        for course, rows in group_by_course(data.grades).items()
    }
    result = releases.approx_grade_quantiles(spark, data.path).collect()
    assert_rows(
        [row[:2] for row in result],
        [(c, len(v)) for c, v in sorted_grades.items() if len(v) >= 3],
    )
    for course, count, *quartiles in result:
        assert quartiles == sorted(quartiles)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = range(
                bisect_left(sorted_grades[course], value),
                bisect_right(sorted_grades[course], value),
            )
            assert (
                min(abs(rank + 1 - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_active_account_estimates(spark, data):
    calls = [
        call
        for call in data.access_log
        if call.user_id is not None and call.operation is not None
    ]
    periods = group_by(
        calls, lambda c: ("day", c.called_at.date(), c.operation)
    ) | group_by(
        calls,
        lambda c: (
            "week",
            c.called_at.date() - timedelta(c.called_at.weekday()),
            c.operation,
        ),
    )
    exact = {
        period: len({call.user_id for call in rows}) for period, rows in periods.items()
    }
    estimated = {
        row[:3]: row[3]
        for row in audits.approx_active_accounts(spark, data.path).collect()
    }
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[period] - count), count) for period, count in exact.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert fmean(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95


def test_noise_is_two_sided_geometric_and_deterministic_per_secret(spark, campus):
    courses = range(6000)
    duplicated_pairs = [
        (student, course) for course in courses for student in range(course % 3)
    ] * 2
    data = campus(
        course=[(course, "Course") for course in courses],
        enrollment=[
            (enrollment_id, *pair, TERM_START)
            for enrollment_id, pair in enumerate(duplicated_pairs)
        ],
    )

    def compute_noise(**options):
        noisy_counts = dict(
            releases.noisy_enrollment_counts(spark, data.path, **options).collect()
        )
        return [noisy_counts[course] - course % 3 for course in courses]

    samples = compute_noise()
    assert samples == compute_noise()
    assert abs(correlation(samples, compute_noise(secret=OTHER_SECRET))) < 0.05
    for value, probability in (
        (0, 0.462),
        (1, 0.170),
        (-1, 0.170),
        (2, 0.063),
        (-2, 0.063),
    ):
        assert samples.count(value) / len(samples) == pytest.approx(
            probability, abs=0.02
        )


def test_research_extract_masks_small_cohorts_and_uses_stable_pseudonyms(spark, data):
    attendance = group_by(data.attendance, lambda record: record.student_id)
    eligible = [
        s
        for s in data.student
        if within_clearance(s.clearance_level, 2) and attendance[s.student_id]
    ]
    expected = []
    for cohort, students in group_by(
        eligible, lambda s: (normal(s.department), s.dob and s.dob.year)
    ).items():
        cohort_fields = (None, None, True) if len(students) < 3 else (*cohort, False)
        status_lists = [
            [record.status for record in attendance[student.student_id]]
            for student in students
        ]
        expected += [
            (*cohort_fields, len(statuses), sum(statuses)) for statuses in status_lists
        ]

    extract = releases.pseudonymous_attendance_extract(spark, data.path).collect()
    assert_rows([row[1:] for row in extract], expected)
    assert_rows(releases.pseudonymous_attendance_extract(spark, data.path), extract)
    other_extract = releases.pseudonymous_attendance_extract(
        spark, data.path, secret=OTHER_SECRET
    ).collect()
    assert len({row.pseudonym for row in extract + other_extract}) == 2 * len(expected)


def test_audit_sample_draws_up_to_five_records_per_recorder(spark, data):
    strata = group_by(data.attendance, lambda record: record.recorded_by_user_id)
    sample = group_by(
        sorted(reports.attendance_audit_sample(spark, data.path).collect()),
        lambda row: row[0],
    )
    assert set(sample) == set(strata) - {None}
    for recorder, rows in sample.items():
        total, sampled_ids = len(strata[recorder]), sorted(
            {row.attendance_id for row in rows}
        )
        assert len(sampled_ids) == min(total, 5)
        assert set(sampled_ids) <= {record.attendance_id for record in strata[recorder]}
        assert rows == [
            (recorder, n, row_id, total, total / len(sampled_ids))
            for n, row_id in enumerate(sampled_ids, 1)
        ]


def test_audit_sample_is_uniform_and_depends_on_seed_not_row_order(spark, campus):
    attendance = [(n, 1, 1, True, TERM_START, n // 20) for n in range(8000)]
    sample = reports.attendance_audit_sample(
        spark, campus(attendance=attendance).path
    ).collect()
    assert all(
        65 < count < 135
        for count in Counter(row.attendance_id % 20 for row in sample).values()
    )
    reversed_input_dir = campus(attendance=attendance[::-1]).path
    assert_rows(reports.attendance_audit_sample(spark, reversed_input_dir), sample)
    assert set(
        reports.attendance_audit_sample(spark, reversed_input_dir, seed=2).collect()
    ) != set(sample)
