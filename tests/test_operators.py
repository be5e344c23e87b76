"""Test the generic operators against brute-force results on skewed, multi-partition inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollvault.operators import partners, tiles
from rollvault.operators.graphs import connected_components, find_roots
from rollvault.operators.joins import skew_join, apply_updates
from rollvault.operators.ordering import HOT_GROUP_SETTING, number_rows, running
from rollvault.operators.search import search_rows
from rollvault.operators.similarity import find_similar_sets
from tests.support.tables import assert_rows, group_by


@pytest.fixture(autouse=True)
def several_partitions(configure):
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def rng():
    return random.Random(7)


def sets_of(memberships):
    return {
        key: {row[1] for row in rows}
        for key, rows in group_by(memberships, lambda row: row[0]).items()
    }


def test_row_numbers_are_consecutive_across_partitions_and_skip_filtered_rows(
    spark, rng
):
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(10**12), 2000)]
    filter_flags = {
        key: rng.choice([True, False, None]) if key > 5 * 10**11 else False
        for key in keys
    }
    df = spark.createDataFrame(filter_flags.items(), "key bigint, wanted boolean")
    numbered = number_rows(
        df, [F.desc("key")], "number", after=2**40, where=F.col("wanted")
    )

    selected_keys = sorted((key for key in keys if filter_flags[key]), reverse=True)
    expected_numbers = {
        key: number for number, key in enumerate(selected_keys, 2**40 + 1)
    }
    assert_rows(
        numbered.rows,
        [(key, filter_flags[key], expected_numbers.get(key)) for key in keys],
    )
    assert numbered.last == 2**40 + len(selected_keys)


def test_running_values_with_split_hot_keys_match_standard_window(
    spark, configure, rng
):
    keys = ["hot"] * 10 + [None] * 6 + list("abcdefgh")
    rows = [
        (rng.choice(keys), rng.randrange(3), n, None if n % 100 else n)
        for n in range(3000)
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, rare int")
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.coalesce(F.sum("rare").over(preceding_window), F.lit(0)),
        F.last("rare", ignorenulls=True).over(preceding_window),
        F.lead("id").over(window),
    )

    configure(HOT_GROUP_SETTING, "400")
    result_df = running(
        df,
        ["key"],
        ["time", "id"],
        totals={"total": F.col("rare")},
        previous={"last_rare": F.col("rare")},
        following={"next_id": F.col("id")},
    )
    assert len(result_df.inputFiles()) == 7
    assert_rows(result_df, expected_df)


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 50_000, 1, 8).withColumn("key", F.least("id", F.lit(1000)))
    joined_df = skew_join(df, df.groupBy("key").count(), "key")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 1000,
        49_000: 49_000,
    }
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_apply_updates_sets_nulls_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 2, "y")], "kept string, id int, value string"
    )
    updates_df = spark.createDataFrame([(1, None), (3, "z")], "id int, value string")
    assert_rows(
        apply_updates(target_df, updates_df, "id", ["value"]),
        [("a", 1, None), ("b", 2, "y")],
    )


def test_search_matches_literal_text_within_single_column(spark):
    df = spark.createDataFrame(
        [("AB", "c"), ("a.c", None)], "first string, second string"
    )
    matches_df = search_rows(df, df.columns, ["b", "b", "bc", ".", "%"])
    assert_rows(matches_df, [("b", "AB", "c"), (".", "a.c", None)])
    assert_rows(search_rows(df, df.columns, []), [])


def test_finds_roots_and_depths_in_long_chain(spark):
    chain_df = spark.range(1, 3000).selectExpr(
        "id AS node", "id - 1 AS parent", "1 AS depth"
    )
    assert_rows(
        find_roots(chain_df, ["depth"]), [(node, 0, node) for node in range(1, 3000)]
    )


def test_connected_components_handles_shuffled_path_star_and_self_loop(spark, rng):
    path = rng.sample(range(500), 500)
    star = range(1000, 1200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((star[-1], node) for node in star),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_rows(
        components_df, [(node, 0) for node in path] + [(node, 1000) for node in star]
    )


@pytest.fixture
def memberships(rng):
    """Return TA and student course memberships. Courses 0-2 are hot keys; ID 0 is in nearly every course."""

    def make_memberships(num_people):
        hot_course_rows = [
            (n, course)
            for n in range(num_people)
            for course in range(3)
            if rng.random() < 0.6
        ]
        hot_member_rows = [(0, course) for course in range(2, 40)]
        return (
            hot_course_rows
            + hot_member_rows
            + [
                (rng.randrange(num_people), rng.randrange(40))
                for _ in range(2 * num_people)
            ]
        )

    return make_memberships(90), make_memberships(150)


def test_finds_shared_groups(spark, rng, memberships):
    ta_courses, student_courses = map(sets_of, memberships)
    pairs = [
        (rng.choice([0, rng.randrange(95)]), rng.choice([0, rng.randrange(155)]))
        for _ in range(600)
    ]
    result_df = partners.find_shared_groups(
        spark.createDataFrame([*pairs, (None, 1)], "ta int, student int"),
        spark.createDataFrame(memberships[0], "ta int, course int"),
        spark.createDataFrame(memberships[1], "student int, course int"),
        "course",
    )
    shared_courses = {
        (a, s): ta_courses.get(a, set()) & student_courses.get(s, set())
        for a, s in pairs
    }
    assert_rows(
        result_df,
        [
            (*pair, course)
            for pair, courses in shared_courses.items()
            for course in courses
        ],
    )


@pytest.mark.parametrize(
    "tile_side", [2, 16, 10**6], ids=["all crowded", "some crowded", "none crowded"]
)
def test_partner_counts_are_independent_of_tile_size(
    spark, monkeypatch, memberships, tile_side
):
    monkeypatch.setattr(tiles, "TILE_SIDE", tile_side)
    ta_courses, student_courses = map(sets_of, memberships)
    shared_courses = [
        (ta, student, ta_courses[ta] & student_courses[student])
        for ta in ta_courses
        for student in student_courses
    ]
    level_counts = Counter(
        (ta, student % 3 or None) for ta, student, courses in shared_courses if courses
    )
    exclusive_counts = Counter(
        (ta, *courses) for ta, _, courses in shared_courses if len(courses) == 1
    )

    level = F.nullif(F.col("student") % 3, F.lit(0))
    assignments_df = spark.createDataFrame(memberships[0], "ta int, course int")
    enrollments_df = spark.createDataFrame(
        memberships[1], "student int, course int"
    ).withColumn("level", level)
    assert_rows(
        partners.count_partners(assignments_df, enrollments_df, "course"),
        [(*key, n) for key, n in level_counts.items()],
    )
    exclusive_df = partners.count_exclusive_partners(
        assignments_df, enrollments_df, "course"
    ).where("partners != 0")
    assert_rows(exclusive_df, [(*key, n) for key, n in exclusive_counts.items()])


def test_partner_counts_are_exact_with_hundreds_of_large_groups(spark):
    def assign_two_courses(id_column):
        course_expr = "explode(array(id % 300, (id + 1) % 300)) AS course"
        return spark.range(300 * 20).selectExpr(f"id AS {id_column}", course_expr)

    join_args = assign_two_courses("ta"), assign_two_courses("student"), "course"
    assert_rows(partners.count_partners(*join_args), [(ta, 60) for ta in range(6000)])
    expected = [(ta, course % 300, 20) for ta in range(6000) for course in (ta, ta + 1)]
    assert_rows(partners.count_exclusive_partners(*join_args), expected)


def test_bitmaps_for_random_enrollments_use_under_a_tenth_of_join_rows(spark, rng):
    students = rng.sample(range(10**15), 10_000)
    assignments = [
        (ta, course) for ta in range(1000) for course in rng.sample(range(100), 3)
    ]
    enrollments = [
        (student, course, student % 6)
        for student in students
        for course in rng.sample(range(100), 5)
    ]
    rosters = sets_of((course, student) for student, course, _ in enrollments)
    assignments_df = spark.createDataFrame(assignments, "ta int, course int")
    input_dfs = assignments_df, spark.createDataFrame(
        enrollments, ["student", "course", "level"]
    )

    counts_df = (
        partners.count_partners(*input_dfs, "course").groupBy("ta").sum("partners")
    )
    students_by_ta = {
        ta: set().union(*map(rosters.get, courses))
        for ta, courses in sets_of(assignments).items()
    }
    assert_rows(
        counts_df,
        [(ta, len(student_ids)) for ta, student_ids in students_by_ta.items()],
    )
    join_row_count = sum(len(rosters[course]) for _, course in assignments)
    assert (
        partners.build_partner_bitmaps(*input_dfs, "course").count()
        < join_row_count / 10
    )


def test_tiled_join_limits_pairs_per_task(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIDE", 20)
    left, right = (
        spark.range(303).selectExpr(f"id AS {side}", "greatest(id, 299) AS key")
        for side in "ab"
    )
    pairs = (
        tiles.tiled_join(left, right, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_rows([pair[:3] for pair in pairs], left.join(right, "key"))
    assert (
        max(Counter(pair.task for pair in pairs).values())
        < 2 * tiles.TILES_PER_TASK * 20**2
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, rng, threshold):
    base_sets = [
        rng.sample(range(1, 900), size) for size in (2, 3, 4, 5, 9, 20, 60, 400)
    ]
    variants = [
        [0, *items[rng.randrange(len(items) // 3 + 1) :]]
        for items in base_sets
        for _ in range(8)
    ]
    variants = [
        items + rng.sample(range(900), rng.choice([0, 0, 1, 3])) for items in variants
    ]
    memberships = [
        (set_id, item)
        for set_id, items in enumerate(variants)
        for item in items + items[:2]
    ]
    sets = {
        set_id: items
        for set_id, items in sets_of(memberships).items()
        if len(items) >= 3
    }
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]

    result_df = find_similar_sets(
        spark.createDataFrame(memberships, "course int, student int"),
        threshold,
        min_size=3,
    )
    assert_rows(
        result_df,
        [pair for pair in overlaps if Fraction(*pair[2:]) >= Fraction(str(threshold))],
    )
