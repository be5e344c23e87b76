"""Tests that erasure is complete only after the secret holder retracts rows from the pseudonymous extract."""

from pathlib import Path

import pytest

from rollvault import open_store
from rollvault.functions.crypto import Secret
from rollvault.jobs import deletions
from rollvault.jobs.releases import (
    pseudonymous_attendance_extract,
    retract_research_rows,
)
from rollvault.plans.releases import remove_students_from_extract
from rollvault.policy import AccessDenied
from tests.support.campus import ADMIN_ID, TA_ID, TERM_START, command, student
from tests.support.stores import stopped_after_publishing
from tests.support.tables import assert_rows

pytestmark = pytest.mark.slow

EXTRACT_SCHEMA = "pseudonym string, department string, birth_year int, masked boolean, marks int, present_marks int"


@pytest.fixture
def small_cohort(campus):
    """Build a dataset where students 6 to 9 form one cohort, and 6 and 7 are duplicates of the person to erase."""
    cohort = [student(student_id, department="Reefs") for student_id in (6, 8, 9)]
    cohort.append(student(7, department="Reefs", email="student6@campus.example"))
    return campus(
        student=[*map(student, range(1, 6)), *cohort],
        attendance=[
            (student_id, student_id, 1, True, TERM_START, TA_ID)
            for student_id in range(1, 10)
        ],
        commands=[command(1, ADMIN_ID, "delete_student", student_id=6)],
    )


def listed_extract_files(store):
    store.refresh()
    leftovers = (
        store["erasure_leftovers"]
        .where("contains(path, '/research_attendance/')")
        .collect()
    )
    return {row.path.removeprefix("file:"): row.place for row in leftovers}


def test_erasure_covers_all_merged_ids_and_reports_superseded_files(
    spark, small_cohort, store_dir
):
    store = open_store(spark, store_dir, store_dir)
    delete_job = deletions.delete_students
    for job in (
        pseudonymous_attendance_extract,
        deletions.merge_duplicate_students,
        delete_job,
    ):
        job(spark, small_cohort.path, store_dir)
    deletions.audit_erasure(spark, store_dir)
    flagged_files = listed_extract_files(store)
    assert set(flagged_files.values()) == {"pseudonymous"}
    with pytest.raises(AccessDenied):
        # This is a dummy secret for the test.
        retract_research_rows(spark, store_dir, secret=Secret(b"another secret"))

    with stopped_after_publishing():
        retract_research_rows(spark, store_dir)
    cleaned_files = open_store(spark, store_dir).files("research_attendance")
    extract = retract_research_rows(spark, store_dir).select(
        "department", "birth_year", "masked"
    )
    assert_rows(extract, [("tides", 2005, False)] * 5 + [(None, None, True)] * 2)
    assert listed_extract_files(store) == dict.fromkeys(flagged_files, "superseded")
    assert store.files("research_attendance") == cleaned_files

    for file in flagged_files:
        Path(file).unlink()
    deletions.audit_erasure(spark, store_dir)
    assert not listed_extract_files(store)


def test_retraction_in_separate_store_matches_fresh_extract(
    spark, small_cohort, store_dir, tmp_path
):
    research_dir = str(tmp_path / "research")
    pseudonymous_attendance_extract(
        spark, small_cohort.path, research_dir, min_students=4
    )
    deletions.delete_students(spark, small_cohort.path, store_dir)
    fresh_extract = pseudonymous_attendance_extract(
        spark, store_dir, min_students=4
    ).collect()
    assert sum(row.masked for row in fresh_extract) == 3
    assert_rows(retract_research_rows(spark, store_dir, research_dir), fresh_extract)
    with pytest.raises(ValueError, match="has released no"):
        retract_research_rows(spark, store_dir)


def test_masked_students_do_not_count_toward_null_attribute_cohort_size(spark):
    rows = [(pseudonym, None, None, pseudonym > "c", 2, 1) for pseudonym in "abcde"]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    remaining = remove_students_from_extract(
        extract, extract.where("pseudonym = 'a'").select("pseudonym"), 3
    )
    assert_rows(
        remaining, [(pseudonym, None, None, True, 2, 1) for pseudonym in "bcde"]
    )
