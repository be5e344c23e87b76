"""Verify a store's five security controls using probe requests generated from its accounts and students.

Each check runs test cases through the same plans that serve real requests and compares the results with an
independent definition of the rule in this module. Nothing is written to the record tables.

Every account, student and course is covered without a full cross join. Each is paired with one *example* row
per group on the other side: per student level, or per role and clearance. The number of probes is therefore
linear in the table sizes, assuming there are few distinct levels.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import ACCEPTED
from rollvault.functions.crypto import NONCE_BYTES, TAG_BYTES, Key
from rollvault.operators.joins import flag_matches, skew_join, matching, union_all
from rollvault.plans import calls, extracts, grading, releases, rosters
from rollvault.plans.commands import with_actor
from rollvault.plans.protection import get_stored_ciphertexts
from rollvault.plans.scopes import ENROLLMENT_KEYS, student_levels
from rollvault.policy import MEMBER_ROLES, ROLES, STAFF_ROLES, STUDENT, TA, is_permitted
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize, materialize_all


def verify_controls(tables: Tables, key: Key, min_rows: int) -> DataFrame:
    """Return one row per ``control`` and ``check_name``, with counts of ``cases`` and ``violations``."""
    student_probes, course_probes = materialize_all(
        _build_student_probes(tables), _build_course_probes(tables)
    )
    profiles, entries = materialize_all(
        _probe_profile_reads(tables, student_probes),
        _probe_grade_entries(tables, union_all([student_probes, course_probes])),
    )
    role_checks = [
        _check_account_roles(tables),
        _check_profile_scopes(profiles),
        _check_grade_reads(tables, key),
        _check_write_roles(entries),
        _check_attendance_writes(tables, course_probes),
    ]
    controls = {
        "access_by_role": union_all(role_checks),
        "small_group_suppression": _check_suppression(tables, key, min_rows),
        "clearance_on_writes": _check_write_clearance(entries),
        "clearance_on_reads": _check_read_clearance(profiles),
        "encryption_at_rest": _check_encryption_at_rest(tables, key),
    }
    report = union_all(
        checks.select(F.lit(name).alias("control"), "*")
        for name, checks in controls.items()
    )
    return report.withColumn("passed", F.col("violations") == 0)


def _count_violations(cases: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Count cases and violations per check. Each check pairs a row filter with the expectation for those rows."""
    check_counts = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(in_scope).alias("cases"),
            F.count_if(in_scope & ~expectation.eqNullSafe(True)).alias("violations"),
        )
        for name, (in_scope, expectation) in checks.items()
    ]
    return cases.agg(F.array(*check_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def _has_role(*roles: str) -> Column:
    return F.col("role").isin(*roles).eqNullSafe(True)


def _has_clearance() -> Column:
    return (F.col("clearance_level") >= F.col("student_level")).eqNullSafe(True)


def _select_accounts(tables: Tables) -> DataFrame:
    return tables["users"].select(
        "user_id", "role", "clearance_level", F.col("student_id").alias("own_id")
    )


def _select_ta_assignments(tables: Tables) -> DataFrame:
    return tables["ta_course"].select(F.col("ta_user_id").alias("user_id"), "course_id")


def _cross_join_examples(
    df: DataFrame, candidates: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Pair each row of ``df`` with the minimum row of ``candidates`` in each ``group_columns`` group."""
    examples = candidates.groupBy(*group_columns).agg(
        F.min(F.struct(*candidates.columns)).alias("example")
    )
    with_examples = df.withColumn(
        "examples", examples.agg(F.collect_list("example")).scalar()
    )
    return with_examples.select(*df.columns, F.inline_outer("examples"))


def _with_example_accounts(tables: Tables, df: DataFrame) -> DataFrame:
    known_role = F.when(_has_role(*ROLES), F.col("role"))
    return _cross_join_examples(
        df, _select_accounts(tables), known_role, "clearance_level"
    ).dropna(subset="user_id")


def _build_student_probes(tables: Tables) -> DataFrame:
    """Build account-student pairs, flagged ``taught`` if the student is in one of the account's TA courses.

    Besides the examples, each account is paired with its own student and one student per level in each of its courses.
    """
    accounts = _select_accounts(tables)
    students = student_levels(tables)
    enrollments = tables["enrollment"].select(ENROLLMENT_KEYS)
    min_student_id = F.min("student_id").alias("student_id")
    course_examples = enrollments.join(students, "student_id").groupBy(
        "course_id", "student_level"
    )
    course_examples = skew_join(
        _select_ta_assignments(tables),
        course_examples.agg(min_student_id),
        "course_id",
        "inner",
    )
    probes = [
        _cross_join_examples(accounts, students, "student_level"),
        _with_example_accounts(tables, students),
        accounts.join(students, F.col("own_id") == F.col("student_id")),
        accounts.join(course_examples.drop("course_id"), "user_id"),
    ]
    probes = materialize(union_all(probes).distinct())
    ta_probe_courses = probes.where(_has_role(TA)).join(enrollments, "student_id")
    taught = matching(
        ta_probe_courses, _select_ta_assignments(tables), ["user_id", "course_id"]
    )
    return flag_matches(probes, taught, ["user_id", "student_id"], "taught")


def _build_course_probes(tables: Tables) -> DataFrame:
    """Pair each course and one of its students with the example accounts and the course's assigned TAs."""
    enrollments = tables["enrollment"].join(student_levels(tables), "student_id")
    first_students = enrollments.groupBy("course_id").agg(
        F.min(F.struct("student_id", "student_level")).alias("first")
    )
    courses = (
        tables["course"]
        .join(first_students, "course_id", "left")
        .select("course_id", "first.*")
    )
    assigned_probes = courses.join(_select_ta_assignments(tables), "course_id").join(
        _select_accounts(tables), "user_id"
    )
    probes = union_all(
        [_with_example_accounts(tables, courses), assigned_probes]
    ).distinct()
    return flag_matches(
        probes, _select_ta_assignments(tables), ["user_id", "course_id"], "assigned"
    )


def _probes_to_calls(
    tables: Tables, probes: DataFrame, operation: str, student_arg: Column
) -> Tables:
    """Return the tables with the probes as the access log. Probe columns pass through in the ``call_id`` struct."""
    call_columns = F.lit(operation).alias("operation"), student_arg.cast(
        "string"
    ).alias("student_arg")
    return ChainMap(
        {
            "access_log": probes.select(
                F.struct("*").alias("call_id"), "user_id", *call_columns
            )
        },
        tables,
    )


def _probes_to_commands(tables: Tables, probes: DataFrame, operation: str) -> DataFrame:
    """Convert the probes to well-formed commands. Probe columns pass through in the ``probe`` struct."""
    commands = probes.select(
        F.struct("*").alias("probe"),
        F.lit(operation).alias("operation"),
        F.lit(True).alias("well_typed"),
        F.col("user_id").alias("actor_user_id"),
        *ENROLLMENT_KEYS,
        F.lit(b"probe").alias("grade_value_encrypted"),
    )
    return with_actor(commands, tables["users"])


def _probe_profile_reads(tables: Tables, probes: DataFrame) -> DataFrame:
    responses = calls.get_student_profiles(
        _probes_to_calls(tables, probes, "student_profile", F.col("student_id"))
    )
    return responses.select(
        "call_id.*", "outcome", F.col("student_id").alias("shown_id")
    )


def _probe_grade_entries(tables: Tables, probes: DataFrame) -> DataFrame:
    """Validate each probe as a grade entry. Probes without a course default to an existing one."""
    default_course_id = tables["course"].agg(F.min("course_id")).scalar()
    probes = probes.withColumn("course_id", F.coalesce("course_id", default_course_id))
    entries = _probes_to_commands(tables, probes, "insert_grade")
    return grading.validate_grade_entries(tables, entries).select("probe.*", "outcome")


def _check_account_roles(tables: Tables) -> DataFrame:
    all_rows = F.lit(True)
    return _count_violations(
        tables["users"],
        accounts_hold_a_known_role=(all_rows, _has_role(*ROLES)),
        nobody_reads_tables_directly=(
            all_rows,
            ~is_permitted(F.col("role"), F.lit("read_table")),
        ),
    )


def _check_profile_scopes(profiles: DataFrame) -> DataFrame:
    is_rejected = F.col("outcome").isin("not_in_ta_courses", "bad_argument")
    return _count_violations(
        profiles,
        students_see_no_other_profile=(
            _has_role(STUDENT),
            F.expr("shown_id IS NULL OR shown_id = own_id"),
        ),
        assistants_see_no_student_outside_their_courses=(
            _has_role(TA) & ~F.col("taught"),
            is_rejected,
        ),
        outsiders_are_refused=(
            ~_has_role(*MEMBER_ROLES),
            F.col("outcome") == "role_denied",
        ),
    )


def _check_grade_reads(tables: Tables, key: Key) -> DataFrame:
    """Check the ``view_grades`` response and the transcript extract for every account."""
    responses = calls.summarize_grade_calls(
        _probes_to_calls(tables, _select_accounts(tables), "view_grades", F.lit(None))
    )
    published_counts = (
        tables["grades"].groupBy("student_id").agg(F.count_if("is_published"))
    )
    published_counts = published_counts.toDF("own_id", "published")
    transcript_counts = (
        extracts.transcripts(tables, key)
        .groupBy("user_id")
        .count()
        .toDF("user_id", "sent")
    )
    cases = skew_join(
        responses.select("call_id.*", "outcome", "row_count"),
        published_counts,
        "own_id",
    )
    return _count_violations(
        cases.join(transcript_counts, "user_id", "left").fillna(
            0, ["row_count", "published", "sent"]
        ),
        students_get_exactly_their_published_grades=(
            _has_role(STUDENT),
            F.expr("row_count = published AND sent = published"),
        ),
        other_roles_get_no_grades=(
            ~_has_role(*STAFF_ROLES, STUDENT),
            F.expr("outcome = 'role_denied' AND sent = 0"),
        ),
    )


def _check_write_roles(entries: DataFrame) -> DataFrame:
    return _count_violations(
        entries,
        only_staff_enter_grades=(
            ~_has_role(*STAFF_ROLES),
            F.col("outcome") == "role_denied",
        ),
    )


def _check_attendance_writes(tables: Tables, probes: DataFrame) -> DataFrame:
    marks = rosters.validate_attendance_commands(
        tables, _probes_to_commands(tables, probes, "record_attendance")
    )
    is_authorized = _has_role(*STAFF_ROLES) | (_has_role(TA) & F.col("assigned"))
    is_accepted = F.col("outcome") == ACCEPTED
    return _count_violations(
        marks.select("probe.*", "outcome"),
        only_staff_and_assigned_assistants_record_marks=(~is_authorized, ~is_accepted),
        entitled_recorders_are_accepted=(
            is_authorized & F.col("student_id").isNotNull(),
            is_accepted,
        ),
    )


def _check_suppression(tables: Tables, key: Key, min_rows: int) -> DataFrame:
    averages = releases.safe_averages(tables["grades"], key, min_rows)
    is_small_group = F.col("count") < min_rows
    is_released = F.col("records_count").isNotNull()
    return _count_violations(
        tables["grades"]
        .groupBy("course_id")
        .count()
        .join(averages, "course_id", "left"),
        small_courses_are_withheld=(is_small_group, ~is_released),
        other_courses_are_released=(~is_small_group, is_released),
    )


def _check_write_clearance(entries: DataFrame) -> DataFrame:
    is_accepted = F.col("outcome") == ACCEPTED
    return _count_violations(
        entries.where(_has_role(*STAFF_ROLES)),
        writers_below_the_student_are_refused=(~_has_clearance(), ~is_accepted),
        cleared_writers_are_accepted=(
            _has_clearance() & F.col("course_id").isNotNull(),
            is_accepted,
        ),
    )


def _check_read_clearance(profiles: DataFrame) -> DataFrame:
    is_own_profile = _has_role(STUDENT) & (F.col("own_id") == F.col("student_id"))
    in_scope = (
        _has_role(*STAFF_ROLES) | (_has_role(TA) & F.col("taught")) | is_own_profile
    )
    return _count_violations(
        profiles.where(in_scope & (F.col("outcome") != "bad_argument")),
        students_above_the_reader_look_missing=(
            ~_has_clearance(),
            F.col("outcome") == "no_row",
        ),
        cleared_readers_see_the_student=(
            _has_clearance(),
            F.col("shown_id") == F.col("student_id"),
        ),
    )


def _check_encryption_at_rest(tables: Tables, key: Key) -> DataFrame:
    ciphertexts = get_stored_ciphertexts(tables).where(F.col("value").isNotNull())
    valid_length_ciphertexts = ciphertexts.where(
        F.length("value") >= NONCE_BYTES + TAG_BYTES
    )
    nonce_counts = valid_length_ciphertexts.groupBy(
        F.substring("value", 1, NONCE_BYTES)
    ).count()
    all_rows = F.lit(True)
    is_printable = F.col("value").cast("string").rlike(r"\A\p{Print}+\z")
    return _count_violations(
        ciphertexts,
        nothing_looks_like_clear_text=(all_rows, ~is_printable),
        the_key_reads_every_value=(all_rows, key.decrypt("value").isNotNull()),
    ).union(
        _count_violations(
            nonce_counts, no_nonce_is_used_twice=(all_rows, F.col("count") == 1)
        )
    )
