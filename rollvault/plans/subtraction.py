"""Detection of unpublished grades exposed by an iterative differencing attack on course and student averages.

A released group with one unknown grade discloses it, which may leave the grade's other group with just one.
Each group is stored as one row: its ``unknown`` grade count, the XOR of those grades' IDs, and the XOR of their
other groups' IDs. With one grade left the XORs identify it, so a step is one aggregation and needs no join.

Most datasets converge within a few steps. Longer runs come from chains of groups with two unknown grades each,
which are traversed by pointer jumping instead of step by step.
"""

from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.operators.graphs import find_roots
from rollvault.operators.joins import flag_matches, union_all
from rollvault.plans.inference import is_unpublished_grade
from rollvault.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 4
CHECKPOINTS_PER_TRAVERSAL = 4
# Maximum number of steps covered by one traversal. Longer chains require multiple traversals.
MAX_TRAVERSAL_STEPS = 4**6

_GROUP_KEYS = ["is_course", "id"]


def recoverable_grades(grades: DataFrame, min_rows: int) -> DataFrame:
    """Return each recoverable grade with its disclosure step and source (course, student or both)."""
    is_course = F.col("is_course")
    revealed_by = (
        F.when(F.count("*") == 2, "both")
        .when(F.bool_or(is_course), "course")
        .otherwise("student")
    )
    return (
        _find_disclosures(grades, min_rows)
        .groupBy(
            "grade_id",
            F.when(is_course, F.col("other_id"))
            .otherwise(F.col("id"))
            .alias("student_id"),
            F.when(is_course, F.col("id"))
            .otherwise(F.col("other_id"))
            .alias("course_id"),
            F.col("step").cast("int").alias("revealed_in_round"),
        )
        .agg(revealed_by.alias("revealed_by"))
    )


def _find_disclosures(grades: DataFrame, min_rows: int) -> DataFrame:
    """Return one row per group that discloses a grade, with the ``step`` of the disclosure."""
    disclosures, step = [], 0
    while True:
        groups = _released_groups(
            _build_group_memberships(grades, disclosures), min_rows
        )
        for _ in range(CHECKPOINTS_PER_TRAVERSAL):
            for _ in range(STEPS_PER_CHECKPOINT):
                step += 1
                groups = _run_subtraction_step(groups, step)
            checkpoint = materialize(groups)
            resolved = checkpoint.where("step IS NOT NULL")
            groups = checkpoint.where("step IS NULL")
            disclosures.append(
                resolved.withColumnsRenamed(
                    {"grade_ids": "grade_id", "other_ids": "other_id"}
                )
            )
            if groups.where("unknown = 1").isEmpty():
                return union_all(disclosures)

        chain_disclosures, step = _traverse_chains(
            _build_group_memberships(grades, disclosures), groups, step
        )
        disclosures.append(chain_disclosures)


def _build_group_memberships(
    grades: DataFrame, disclosures: list[DataFrame]
) -> DataFrame:
    """Unpivot each grade into a course-group row and a student-group row, flagged ``secret`` if still unknown."""
    grades = grades.withColumn("secret", is_unpublished_grade())
    if disclosures:
        flagged = flag_matches(grades, union_all(disclosures), "grade_id", "revealed")
        grades = flagged.withColumn("secret", F.expr("secret AND NOT revealed"))
    course_columns = F.lit(True), "course_id", "student_id"
    student_columns = F.lit(False), "student_id", "course_id"
    stacked_groups = F.stack(F.lit(2), *course_columns, *student_columns).alias(
        *_GROUP_KEYS, "other_id"
    )
    return grades.select(stacked_groups, "grade_id", "secret")


def _released_groups(memberships: DataFrame, min_rows: int) -> DataFrame:
    is_secret = F.col("secret")
    groups = memberships.groupBy(
        *_GROUP_KEYS, F.lit(None).cast("bigint").alias("step")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_secret).alias("unknown"),
        F.bit_xor(F.when(is_secret, F.col("grade_id"))).alias("grade_ids"),
        F.bit_xor(F.when(is_secret, F.col("other_id"))).alias("other_ids"),
    )
    return groups.where((F.col("rows") >= min_rows) & (F.col("unknown") > 0))


def _run_subtraction_step(groups: DataFrame, step: int) -> DataFrame:
    """Mark each group with one unknown grade as resolved at ``step`` and remove that grade from its other group."""

    def build_group_struct(**overrides: Column) -> Column:
        names = (*_GROUP_KEYS, "step", "unknown", "grade_ids", "other_ids")
        return F.struct(
            *[
                overrides[name].alias(name) if name in overrides else name
                for name in names
            ]
        )

    resolved = build_group_struct(step=F.lit(step))
    decrement = build_group_struct(
        is_course=~F.col("is_course"),
        id=F.col("other_ids"),
        unknown=-F.col("unknown"),
        other_ids=F.col("id"),
    )
    is_resolvable = F.expr("step IS NULL AND unknown = 1")
    return (
        groups.select(
            F.inline(
                F.when(is_resolvable, F.array(resolved, decrement)).otherwise(
                    F.array(build_group_struct())
                )
            )
        )
        .groupBy(*_GROUP_KEYS, "step")
        .agg(
            F.sum("unknown").alias("unknown"),
            F.bit_xor("grade_ids").alias("grade_ids"),
            F.bit_xor("other_ids").alias("other_ids"),
        )
        .where("unknown > 0")
    )


def _traverse_chains(
    memberships: DataFrame, groups: DataFrame, step: int
) -> tuple[DataFrame, int]:
    """Return the disclosures in up to ``MAX_TRAVERSAL_STEPS`` steps after ``step``, and the last step covered.

    A group with two unknown grades discloses the second one step after a neighboring group discloses the first.
    Traversal stops when a chain first reaches a group with more than two unknowns, as that may start new chains.
    """
    endpoints = memberships.where("secret").join(
        groups.where("unknown <= 2"), _GROUP_KEYS
    )
    node = F.struct("grade_id", "is_course")
    parent = F.expr(
        "struct(grade_ids ^ grade_id AS grade_id, NOT is_course AS is_course)"
    )
    edges = endpoints.where("unknown = 2").select(
        *memberships.columns, node.alias("node"), parent.alias("parent")
    )
    roots = endpoints.where("unknown = 1").select(
        *memberships.columns, node.alias("parent")
    )
    rooted_nodes = find_roots(
        edges.withColumn("delay", F.lit(1).cast("bigint")),
        ["delay"],
        MAX_TRAVERSAL_STEPS,
    )
    reachable = union_all(
        [
            roots.withColumn("delay", F.lit(0)),
            rooted_nodes.join(roots, "parent", "left_semi"),
        ]
    )

    # Chains starting from opposite ends of a path overlap, so keep only the earliest disclosures of each grade.
    arrival_rank = F.rank().over(Window.partitionBy("grade_id").orderBy("delay"))
    disclosures = materialize(
        reachable.withColumns(
            {"arrival": arrival_rank, "step": F.col("delay") + step + 1}
        )
    )
    disclosures = disclosures.where("arrival = 1")
    branching_groups = groups.where("unknown > 2").selectExpr(
        "NOT is_course AS is_course", "id AS other_id"
    )
    first_branch_step = (
        disclosures.join(branching_groups, ["is_course", "other_id"])
        .agg(F.min("step"))
        .first()[0]
    )
    last_step = min(first_branch_step or inf, step + MAX_TRAVERSAL_STEPS)
    return disclosures.where(F.col("step") <= last_step), last_step
