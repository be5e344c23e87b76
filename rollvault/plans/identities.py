"""Identity resolution: account link checks and student deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import explode_matches, translate
from rollvault.functions.crypto import Key
from rollvault.functions.text import normalize_text
from rollvault.operators.edits import Edit, KeyRemap
from rollvault.operators.graphs import connected_components
from rollvault.operators.joins import skew_join, union_all
from rollvault.plans.commands import find
from rollvault.plans.integrity import row_identifier_columns
from rollvault.policy import INSTRUCTOR, STAFF_ROLES, STUDENT, TA, DEFAULT_CLEARANCE
from rollvault.sources.schemas import RECORD_TABLES, Tables
from rollvault.sources.scratch import materialize, materialize_all

# A match key (email, or name and birth date) shared by more students than this is treated as a placeholder.
MAX_STUDENTS_PER_MATCH_KEY = 20


def account_link_findings(tables: Tables) -> DataFrame:
    """Return one row per account and inconsistency between its role, clearance and linked records."""
    role = F.col("role")
    level = F.col("clearance_level")
    users = tables["users"]
    accounts = skew_join(
        users,
        users.groupBy("student_id").agg(F.count("*").alias("holders")),
        "student_id",
    )
    accounts = find(
        accounts,
        tables["student"],
        "student_id",
        "student_found",
        level.alias("student_level"),
    )
    accounts = find(accounts, tables["instructor"], "instructor_id", "instructor_found")
    default_level = translate(role, DEFAULT_CLEARANCE)
    findings = {
        "no_student": (role == STUDENT) & ~F.col("student_found"),
        "no_instructor": (role == INSTRUCTOR) & ~F.col("instructor_found"),
        "staff_with_student_link": role.isin(*STAFF_ROLES, TA)
        & F.col("student_id").isNotNull(),
        "shared_student": F.col("holders") > 1,
        "below_own_record": (role == STUDENT) & (level < F.col("student_level")),
        "unusual_clearance": default_level.isNotNull()
        & ~level.eqNullSafe(default_level),
    }
    return accounts.select(
        "user_id", "role", explode_matches(findings).alias("finding")
    )


def _build_match_edges(student: DataFrame, max_students_per_key: int) -> DataFrame:
    """Link each student to the lowest id with the same match key, which is enough to connect the whole group."""
    email = F.concat(F.lit("email "), normalize_text("email"))
    dob_and_name = F.concat(
        F.col("dob").cast("string"), F.lit(" "), normalize_text("full_name")
    )
    match_keys = student.select(
        "student_id", F.explode(F.array(email, dob_and_name)).alias("value")
    )
    shared_keys = (
        match_keys.groupBy("value")
        .agg(F.min("student_id").alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, max_students_per_key))
    )
    return skew_join(match_keys, shared_keys, "value", "inner").select(
        "student_id", "first_holder"
    )


def find_duplicate_students(student: DataFrame, max_students_per_key: int) -> DataFrame:
    """Cluster student records that are connected by a matching email, or a matching name and birth date.

    Match keys shared by more than ``max_students_per_key`` students are ignored as placeholders.
    """
    members = (
        connected_components(_build_match_edges(student, max_students_per_key))
        .toDF("student_id", "cluster_id")
        .join(student.select("student_id", "clearance_level"), "student_id")
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.max("clearance_level").alias("highest_level"),
    )
    underprotected = (F.col("clearance_level") < F.col("highest_level")).eqNullSafe(
        True
    )
    return skew_join(members, clusters, "cluster_id").select(
        "student_id",
        "cluster_id",
        "cluster_size",
        underprotected.alias("underprotected"),
    )


def plan_merge(tables: Tables, max_students_per_key: int) -> DataFrame:
    """Determine which records are kept, moved or removed when each cluster is merged into its lowest id.

    Enrollments are deduplicated per survivor and course, keeping the oldest. All grades, attendance records
    and accounts are preserved.
    """
    levels = tables["student"].select("student_id", "clearance_level")
    members = find_duplicate_students(tables["student"], max_students_per_key).join(
        levels, "student_id"
    )
    members = members.withColumnRenamed("cluster_id", "survivor_id")
    max_levels = members.groupBy("survivor_id").agg(
        F.max("clearance_level").alias("level")
    )
    members_with_level = skew_join(members, max_levels, "survivor_id")
    survivors = materialize(
        members_with_level.select("student_id", "survivor_id", "level")
    )

    survivor_id = F.col("survivor_id")
    dedup_keys = ["survivor_id", "course_id"]
    needs_remap = survivor_id != F.col("student_id")
    table_names = ("student", "enrollment", "grades", "attendance", "users")
    affected = {
        table_name: tables[table_name].join(survivors, "student_id")
        for table_name in table_names
    }
    oldest = (
        affected["enrollment"]
        .groupBy(dedup_keys)
        .agg(F.min("enrollment_id").alias("oldest"))
    )
    affected["enrollment"] = skew_join(
        affected["enrollment"], materialize(oldest.dropna()), dedup_keys
    )
    actions = {
        "student": F.when(needs_remap, "removed").when(~needs_remap, "kept"),
        "enrollment": F.when(F.col("enrollment_id") > F.col("oldest"), "removed").when(
            needs_remap, "moved"
        ),
    }
    reports = []
    for table_name, df in affected.items():
        action = actions.get(table_name, F.when(needs_remap, "moved")).alias("action")
        reports.append(
            df.select(
                *row_identifier_columns(table_name),
                action,
                "student_id",
                survivor_id,
                "level"
            )
        )
    report = union_all(reports).dropna(subset="action")
    return report.withColumnsRenamed(
        {"student_id": "old_student_id", "level": "clearance_level"}
    )


def build_merge_edits(plan: DataFrame, key: Key) -> dict[str, list[Edit]]:
    """Build the per-table edits that apply the result of :func:`plan_merge`.

    Rows are remapped by student id rather than row id, so no table is shuffled when few students are merged.
    """

    def select_planned_rows(table_name: str, action: str, *columns: str) -> DataFrame:
        planned = plan.where(
            (F.col("table_name") == table_name) & (F.col("action") == action)
        )
        return planned.select(
            F.col("row_id").alias(RECORD_TABLES[table_name].id_column), *columns
        )

    id_mapping, clearance_updates, duplicate_enrollments = materialize_all(
        select_planned_rows("student", "removed", "survivor_id").distinct(),
        select_planned_rows("student", "kept", "clearance_level"),
        select_planned_rows("enrollment", "removed"),
    )
    remap = KeyRemap(id_mapping)
    return {
        "student": [Edit(remap.keys), Edit(clearance_updates)],
        "enrollment": [Edit(duplicate_enrollments), remap],
        "grades": [
            KeyRemap(id_mapping, student_id_encrypted=key.encrypt(F.col("student_id")))
        ],
        "attendance": [remap],
        "users": [remap],
    }
