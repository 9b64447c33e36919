"""Roll up results over the subject hierarchy, which may have arbitrary depth and contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from chalkline.functions.numeric import null_to_zero
from chalkline.operators.answers import accuracy, sum_totals
from chalkline.operators.lookup import lookup
from chalkline.operators.subjects import question_features, cast_subject_parent_ids
from chalkline.scratch import materialize_and_aggregate


def subject_ancestors(subject_meta: DataFrame) -> DataFrame:
    """Build the transitive closure: each subject paired with itself and its ancestors, at the shortest ``distance``.

    Malformed or unknown parent ids are treated as null, and ``is_root`` marks ancestors with no parent.
    Each iteration adds the ancestors of the farthest known ancestor (pointer jumping), doubling the depth covered.
    """
    subjects = cast_subject_parent_ids(subject_meta).select("subject_id", "parent_id")
    valid_parents = subjects.select(
        col("subject_id").alias("parent_id"), col("subject_id").alias("beyond")
    )
    closure, stats = materialize_and_aggregate(
        lookup(subjects, valid_parents, "parent_id", spread_by="subject_id").select(
            "subject_id",
            col("subject_id").alias("ancestor_id"),
            lit(0).alias("distance"),
            "beyond",
        ),
        open_paths=count("beyond"),
    )
    depth = 1
    while stats["open_paths"]:
        frontier = closure.where(col("distance") == depth - 1).select(
            "subject_id", col("beyond").alias("via")
        )
        frontier_ancestors = lookup(
            frontier,
            closure.withColumnRenamed("subject_id", "via"),
            "via",
            "inner",
            spread_by="subject_id",
        )
        extended_paths = frontier_ancestors.select(
            "subject_id",
            "ancestor_id",
            (col("distance") + depth).alias("distance"),
            "beyond",
        )
        depth *= 2
        # Cycles terminate because a path that has completed a cycle finds no ancestor at the new depth.
        closure, stats = materialize_and_aggregate(
            closure.unionByName(extended_paths)
            .groupBy("subject_id", "ancestor_id", "beyond")
            .agg(F.min("distance").alias("distance")),
            open_paths=count(when(col("distance") == depth - 1, col("beyond"))),
        )
    return closure.select(
        "subject_id", "ancestor_id", "distance", col("beyond").isNull().alias("is_root")
    )


def subject_tree_rollup(
    question_totals: DataFrame, question_meta: DataFrame, subject_meta: DataFrame
) -> DataFrame:
    """Return each subject's root, descendant count, and totals for answers whose leaf subject is in its subtree.

    ``question_totals`` holds ``attempts`` and ``correct`` per question. Subjects in or below a cycle have a null root.
    """
    ancestors = subject_ancestors(subject_meta)
    leaf_totals = (
        question_totals.join(
            question_features(question_meta).where(col("subject_count") > 0),
            "question_id",
        )
        .groupBy(col("leaf_subject_id").alias("subject_id"))
        .agg(*sum_totals())
    )
    subtree_totals = (
        ancestors.join(leaf_totals, "subject_id", "left")
        .groupBy(col("ancestor_id").alias("subject_id"))
        .agg(
            (count("*") - 1).cast("int").alias("n_descendants"),
            null_to_zero(F.sum("attempts")).alias("attempts"),
            null_to_zero(F.sum("correct")).alias("correct"),
        )
    )
    roots = ancestors.where("is_root").select(
        "subject_id", col("ancestor_id").alias("root_id")
    )
    return subtree_totals.join(roots, "subject_id", "left").select(
        "subject_id",
        "root_id",
        "n_descendants",
        "attempts",
        "correct",
        accuracy().alias("accuracy"),
    )
