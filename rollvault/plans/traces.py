"""Detection and redaction of residual data (traces) that a deleted record leaves in other tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import translate
from rollvault.operators.edits import Edit
from rollvault.operators.joins import flag_matches, matching, union_all
from rollvault.plans.erasure import union_row_ids
from rollvault.plans.parsing import FIELDS
from rollvault.plans.persons import ACCOUNT, IDENTITY_KEY, REGISTRATION, has_id_kind
from rollvault.sources.schemas import RECORD_TABLES, Field, Table, Tables
from rollvault.sources.scratch import materialize

# Columns that identify whose personal data a row contains, in any table.
PII_COLUMNS_TABLE = Table(
    "student_id",
    Field("actor_user_id", "bigint"),
    Field("operation", "string"),
    Field("body", "string"),
    Field("full_name", "string"),
)
# Tables that store a student's own records.
STUDENT_TABLES = ("student", "enrollment", "grades", "attendance")
# Extracts searched for traces, mapping each ``place`` label to its table name.
EXTRACTS = {
    "staff_grade_book": "staff_grade_book",
    "student_transcripts": "transcripts",
}

# The table that each operation inserts into or updates. Profile edits specify their own target table.
_TARGET_TABLE_BY_OPERATION = {
    "record_attendance": "attendance",
    "insert_grade": "grades",
    "publish_grade": "grades",
    "request_role": "role_requests",
    "approve_request": "role_requests",
    "deny_request": "role_requests",
    "enroll_student": "enrollment",
}
_DETAIL_COLUMNS = ("record_id", "grade_value_encrypted", *FIELDS)
_TARGET_ROW_KEYS = ["_table", "_row"]
# Matches a student ID, even in a malformed body: a complete digit sequence without leading zeros.
_STUDENT_ID_PATTERN = r'student_id[\p{IsWhite_Space}":\[]*(0|[1-9][0-9]*+)(?![0-9])'


def _with_target_row_keys(entries: DataFrame) -> DataFrame:
    target_table = F.coalesce(
        translate("operation", _TARGET_TABLE_BY_OPERATION), "table_name"
    )
    return entries.withColumns(
        {
            "_table": target_table,
            "_row": F.coalesce("record_id", "grade_id", "request_id"),
        }
    )


def _get_detail_columns(entries: DataFrame) -> list[str]:
    return [name for name in _DETAIL_COLUMNS if name in entries.columns]


def redact_entries(entries: DataFrame, deleted_rows: Tables) -> DataFrame:
    """Null out the detail columns of applied commands that target ``deleted_rows``. The commands stay processed.

    This erases the row's data from the commands and prevents them from matching a new row that reuses its ID.
    """
    deleted_keys = union_row_ids(deleted_rows).toDF(*_TARGET_ROW_KEYS)
    flagged = flag_matches(
        _with_target_row_keys(entries), deleted_keys, _TARGET_ROW_KEYS, "_gone"
    )
    redacted_columns = {
        name: F.when(~F.col("_gone"), F.col(name))
        for name in _get_detail_columns(entries)
    }
    return flagged.withColumns(redacted_columns).select(entries.columns)


def build_row_redaction(entries: DataFrame, deleted_rows: Tables) -> Edit:
    """Build an edit that applies the same redaction as :func:`redact_entries` to a stored journal."""
    affected = matching(
        _with_target_row_keys(entries),
        union_row_ids(deleted_rows).toDF(*_TARGET_ROW_KEYS),
        _TARGET_ROW_KEYS,
    )
    return Edit.clearing(
        materialize(affected.select("cmd_id")), _get_detail_columns(entries)
    )


def build_person_redaction(entries: DataFrame, ids: DataFrame) -> Edit:
    """Build an edit that redacts journal entries with personal data for ``ids``, regardless of target row."""
    return Edit.clearing(
        find_commands_with_details(entries, ids), _get_detail_columns(entries)
    )


def find_mentions(df: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """Return one row per reference to any of ``ids``, with the matched identity and the source row's ``columns``.

    A row references the registration in its ``student_id`` and every student ID in its body; ``delete_student``
    commands are excluded. An ``edit_own_profile`` command references the actor's account, with ``has_details``
    true until it is redacted. Any of the :data:`PII_COLUMNS_TABLE` columns may be missing from ``df``.
    """

    def build_mention(id_kind: str, known_id: Column) -> Column:
        return F.struct(
            F.lit(id_kind).alias("id_kind"),
            known_id.try_cast("bigint").alias("known_id"),
        )

    operation = F.col("operation")
    editor_id = F.when(operation == "edit_own_profile", F.col("actor_user_id"))
    column_mentions = F.array(
        build_mention(REGISTRATION, F.col("student_id")),
        build_mention(ACCOUNT, editor_id),
    )
    extracted_ids = F.regexp_extract_all(
        F.coalesce("body", F.lit("")), F.lit(_STUDENT_ID_PATTERN)
    )
    body_mentions = F.transform(
        extracted_ids, lambda raw_id: build_mention(REGISTRATION, raw_id)
    )
    has_text = F.coalesce("body", "full_name").isNotNull().alias("has_details")
    mentions = (
        PII_COLUMNS_TABLE.conform(df, *columns)
        .where(~operation.eqNullSafe("delete_student"))
        .select(*columns, has_text, F.inline(F.concat(column_mentions, body_mentions)))
        .join(ids, IDENTITY_KEY)
    )
    return mentions.withColumn(
        "has_details", F.col("has_details") | has_id_kind(REGISTRATION)
    )


def find_commands_with_details(commands: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ``cmd_id`` of logged, parsed or applied commands that still contain personal data for ``ids``."""
    return materialize(
        find_mentions(commands, ids, "cmd_id")
        .where("has_details")
        .select("cmd_id")
        .distinct()
    )


def filter_by_student_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rename ``student_id`` to ``known_id`` and inner join on it with the registrations in ``ids``."""
    return df.withColumnRenamed("student_id", "known_id").join(
        ids.where(has_id_kind(REGISTRATION)), "known_id"
    )


def find_traces(tables: Tables, ids: DataFrame) -> DataFrame:
    """Return ``student_id``, ``place`` and ``row_id`` for records, extract rows and commands that reference ``ids``."""
    sources = {
        name: tables[name].select("student_id", RECORD_TABLES[name].id_column)
        for name in STUDENT_TABLES
    }
    sources |= {
        source: tables[name].select("student_id", "grade_id")
        for source, name in EXTRACTS.items()
    }
    matches = {
        source: filter_by_student_ids(df.toDF("student_id", "row_id"), ids)
        for source, df in sources.items()
    }
    matches["commands"] = find_mentions(
        tables["commands"].withColumnRenamed("cmd_id", "row_id"), ids, "row_id"
    )
    traces = (
        df.select("student_id", F.lit(name).alias("place"), "row_id")
        for name, df in matches.items()
    )
    return union_all(traces).distinct()


def count_mentions(extracts: Tables, ids: DataFrame) -> DataFrame:
    """Count the ``mentions`` of ``ids`` that contain personal data, per ``table_name`` and person."""
    mention_dfs = [ids.select(F.lit("").alias("table_name"), "student_id").limit(0)]
    for name, df in extracts.items():
        mention_dfs.append(
            find_mentions(df, ids)
            .where("has_details")
            .withColumn("table_name", F.lit(name))
        )
    return (
        union_all(mention_dfs)
        .groupBy("table_name", "student_id")
        .agg(F.count("*").alias("mentions"))
    )


def count_traces(
    ids: DataFrame, commands: DataFrame, extracts: list[DataFrame]
) -> DataFrame:
    """Count the distinct ``commands`` and the extract rows that reference each of ``ids``."""
    count_columns = ["commands_cleared", "records_removed"]
    one = F.lit(1)
    count_dfs = [
        ids.withColumns(dict.fromkeys(count_columns, F.lit(0))),
        commands.select(*ids.columns, "cmd_id")
        .distinct()
        .withColumn("commands_cleared", one),
        *(
            filter_by_student_ids(df.select("student_id"), ids).withColumn(
                "records_removed", one
            )
            for df in extracts
        ),
    ]
    grouped = union_all(count_dfs).groupBy(*IDENTITY_KEY, "student_id")
    return grouped.agg(*(F.sum(name).alias(name) for name in count_columns))
