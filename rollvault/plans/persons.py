"""Identity mapping and erasure across all of a student's current and former registrations and accounts.

Deleting an account or merging two registrations removes the link from the record tables, while logs and
extracts still reference the old id. Both jobs therefore record the link in ``student_identities``: an
``id_kind``, the ``known_id``, and the person's current or most recent ``student_id``. The table contains only
ids and is retained after the person is erased.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import all_of, first_failure
from rollvault.operators.joins import flag_matches, skew_join, matching
from rollvault.plans.commands import DELETED, Effects, admission_checks
from rollvault.plans.erasure import BLOCKED, NOT_FOUND, cascade_delete
from rollvault.sources.schemas import Field, Table, Tables
from rollvault.sources.scratch import materialize

REGISTRATION, ACCOUNT = "registration", "account"
IDENTITY_KEY = ["id_kind", "known_id"]

IDENTITIES = "student_identities"
ERASED_STUDENTS = "erased_students"
PERSISTENT_TABLES = {
    IDENTITIES: Table(
        "known_id", Field("id_kind", "string"), Field("student_id", "bigint")
    ),
    ERASED_STUDENTS: Table("student_id"),
}


def _build_links(
    df: DataFrame,
    id_kind: str,
    known_id_column: str,
    student_id_column: str = "student_id",
) -> DataFrame:
    return df.select(known_id_column, F.lit(id_kind), student_id_column).toDF(
        "known_id", "id_kind", "student_id"
    )


def build_account_links(users: DataFrame) -> DataFrame:
    """Build an identity link for each account that has a ``student_id``."""
    return _build_links(users.dropna(subset="student_id"), ACCOUNT, "user_id")


def has_id_kind(id_kind: str) -> Column:
    """Return a predicate for links of the given kind (registration or account)."""
    return F.col("id_kind") == id_kind


def remap_merged_links(links: DataFrame, merges: DataFrame) -> DataFrame:
    """Map each merged ``student_id``, and every id linked to it, to its ``survivor_id``.

    This keeps the mapping flat: links resolve in one hop no matter how often a person is merged.
    """
    remapped = links.join(merges, "student_id", "left")
    remapped = remapped.withColumn(
        "student_id", F.coalesce("survivor_id", "student_id")
    ).select(links.columns)
    return remapped.unionByName(
        _build_links(merges, REGISTRATION, "student_id", "survivor_id")
    )


def get_linked_ids(students: DataFrame, links: DataFrame) -> DataFrame:
    """Return the identity links of ``students``, plus a self-link for each student's own id."""
    self_links = _build_links(
        students.select("student_id").distinct(), REGISTRATION, "student_id"
    )
    return self_links.unionByName(matching(links, students, "student_id")).distinct()


def validate_erasures(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the ``student_id`` and ``outcome`` for each ``target_id`` in requests that pass admission checks.

    Erasure is blocked if one of the person's accounts recorded attendance, as it would orphan those records.
    A request whose ``earlier`` outcome was not found does not apply to a student assigned that id later.
    """
    is_active = F.col("earlier").isNull() | (F.col("earlier") == BLOCKED)
    targets = requests.where(all_of(admission_checks("delete_student").values()))
    targets = targets.groupBy(F.col("student_id").alias("known_id")).agg(
        F.bool_or(is_active).alias("stands")
    )
    resolved = materialize(
        targets.join(
            tables[IDENTITIES].where(has_id_kind(REGISTRATION)), "known_id", "left"
        ).select(
            F.col("known_id").alias("target_id"),
            F.coalesce("student_id", "known_id").alias("student_id"),
            (F.col("stands") | F.col("student_id").isNotNull()).alias("stands"),
        )
    )
    accounts = matching(tables["users"], resolved, "student_id")
    accounts = accounts.select(
        F.col("user_id").alias("recorded_by_user_id"), "student_id"
    )
    recorders = (
        tables["attendance"]
        .select("recorded_by_user_id")
        .join(accounts, "recorded_by_user_id")
    )
    lookups = {
        "stored": matching(tables["student"], resolved, "student_id"),
        "erased": tables[ERASED_STUDENTS],
        "recorded": recorders,
    }
    for flag, lookup in lookups.items():
        resolved = flag_matches(resolved, lookup, "student_id", flag)
    is_known = F.when(F.col("stored"), F.col("stands")).otherwise(F.col("erased"))
    outcome = first_failure(
        {NOT_FOUND: is_known, BLOCKED: ~F.col("recorded")}, DELETED
    ).alias("outcome")
    return resolved.select(
        "target_id", F.when(is_known, F.col("student_id")).alias("student_id"), outcome
    )


def erase_persons(tables: Tables, requests: DataFrame, targets: DataFrame) -> Effects:
    """Cascade-delete the remaining accounts, then the student rows, of ``targets`` that passed validation."""
    target_outcomes = targets.select("target_id", "outcome").toDF(
        "student_id", "verdict"
    )
    outcome = first_failure(
        admission_checks("delete_student"), otherwise=F.col("verdict")
    )
    outcomes = requests.where("earlier IS NULL").join(
        target_outcomes, "student_id", "left"
    )
    targets_to_erase = targets.where(F.col("outcome") == DELETED)
    edited, removed = {}, {}
    for table_name, id_column in (("users", "user_id"), ("student", "student_id")):
        ids_to_delete = materialize(
            matching(tables[table_name], targets_to_erase, "student_id").select(
                id_column
            )
        )
        edits, deleted_rows = cascade_delete(tables, table_name, ids_to_delete)
        edited |= edits
        removed |= deleted_rows
    return Effects(
        outcomes.withColumn("outcome", outcome), edited=edited, removed=removed
    )
