"""Group sets into small candidate buckets with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature of 128 tokens (``draws``), so two signatures match at a position
with probability equal to the Jaccard similarity of their sets. Each run starts with all sets in one bucket.
A bucket samples ``1 / threshold`` signature positions on average and splits on each, so a pair at the threshold
collides in one child bucket on average, while less similar pairs are pruned. Splitting continues until pairwise
comparison within a bucket is cheaper. Runs are repeated until the probability that a pair at the threshold
collides in at least one leaf bucket reaches the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from chalkline.operators.lookup import lookup
from chalkline.scratch import materialize, materialize_and_aggregate

N_DRAWS = 128

_EXPECTED_DEPTH = 3
_SAMPLED_SETS = 24


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity search parameters and the recall calculations derived from them.

    ``recall`` applies to pairs exactly at ``threshold``; more similar pairs have higher recall.
    Each task compares at most about ``bucket_size`` sets pairwise at a time.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size >= 2
        ):
            raise ValueError(
                f"Need a threshold from 0.1 to 1, a recall below 1 and buckets of at least two: {self}"
            )

    def fewest_shared_draws(self) -> int:
        """Return the minimum number of signature matches a pair needs in order to be verified.

        This filter uses at most a tenth of the allowed false negative rate.
        """
        return int(
            np.searchsorted(
                np.cumsum(self._chances_by_shared_draws()),
                (1 - self.recall) / 10,
                "right",
            )
        )

    def runs_needed(self, depth: int) -> int:
        """Return the minimum number of runs that achieves the target recall when no path exceeds ``depth``."""
        match_counts = np.arange(N_DRAWS + 1)
        extra_split_prob, n_splits = math.modf(1 / self.threshold)
        collision_prob = np.ones(N_DRAWS + 1)
        for _ in range(depth):
            miss_prob = 1 - collision_prob * match_counts / N_DRAWS
            collision_prob = 1 - miss_prob**n_splits * (
                1 - extra_split_prob * (1 - miss_prob)
            )
        weights = self._chances_by_shared_draws() * (
            match_counts >= max(self.fewest_shared_draws(), 1)
        )
        if weights.sum() <= self.recall:
            raise ValueError(f"{N_DRAWS} draws are too few for {self}")
        return next(
            n_runs
            for n_runs in count(1)
            if weights @ (1 - (1 - collision_prob) ** n_runs) >= self.recall
        )

    def buckets(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id``, ``bucket`` and bucket ``size`` for the leaf buckets of all runs, excluding singletons.

        ``sets`` must be a materialized DataFrame with ``set_id`` and ``draws`` columns.
        """
        sets = sets.select("set_id", "draws")
        levels, n_runs, depth = [], 0, _EXPECTED_DEPTH
        while n_runs < (required_runs := self.runs_needed(depth)):
            new_levels = self._run(sets, range(n_runs, required_runs))
            levels = levels + new_levels
            n_runs = required_runs
            depth = max(depth, len(new_levels))
        return reduce(DataFrame.unionByName, levels)

    def _run(self, sets: DataFrame, runs: range) -> list[DataFrame]:
        """Return the leaf buckets at each level. Members are only counted, so large buckets are never collected."""
        roots = array(*(xxhash64(lit(self.seed), lit(run)) for run in runs))
        parents = sets.withColumn("bucket", explode(roots))
        levels = []
        while True:
            children = self._children(parents)
            sizes = (
                children.groupBy("bucket")
                .agg(F.count("*").alias("size"))
                .where(col("size") > 1)
            )
            members = lookup(children, sizes, "bucket", "inner", spread_by="set_id")
            members, metrics = materialize_and_aggregate(members, largest=F.max("size"))
            if (metrics["largest"] or 0) <= self.bucket_size:
                return [*levels, members]
            buckets_to_split = materialize(self._worth_splitting(members, sets))
            if buckets_to_split.isEmpty():
                return [*levels, members]
            levels.append(
                lookup(
                    members,
                    buckets_to_split,
                    "bucket",
                    "left_anti",
                    spread_by="set_id",
                    stored=True,
                )
            )
            remaining = lookup(
                members,
                buckets_to_split,
                "bucket",
                "left_semi",
                spread_by="set_id",
                stored=True,
            )
            parents = materialize(self._with_draws(remaining.drop("size"), sets))

    def _children(self, parents: DataFrame) -> DataFrame:
        """Assign each set to one child bucket per sampled signature position, keyed by the token at that position."""
        uniform = pmod(xxhash64("bucket"), lit(1 << 30)) / (1 << 30)
        splits = sequence(lit(1), floor(1 / self.threshold + uniform))
        token = col("draws")[
            pmod(xxhash64("bucket", "split"), lit(N_DRAWS)).cast("int")
        ]
        child = xxhash64("bucket", "split", token).alias("bucket")
        return parents.withColumn("split", explode(splits)).select("set_id", child)

    def _worth_splitting(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the buckets where splitting saves more than ``bucket_size`` comparisons per set.

        A split retains a fraction ``similarity / threshold`` of the comparisons, with the bucket's mean similarity
        estimated from a small sample. The estimate only decides between splitting and comparing; it never drops a set.
        """
        sample_hash = xxhash64("set_id", "bucket")
        sample = members.where(
            (col("size") > self.bucket_size)
            & (pmod(sample_hash, "size") < _SAMPLED_SETS)
        )
        shuffled_signatures = sort_array(collect_list(struct(sample_hash, "draws")))[
            "draws"
        ]
        samples = (
            self._with_draws(sample, sets)
            .groupBy("bucket", "size")
            .agg(shuffled_signatures.alias("sample"))
        )
        comparisons_saved = col("size") * (
            1 - _mean_similarity(col("sample")) / self.threshold
        )
        return samples.where(comparisons_saved > self.bucket_size).select("bucket")

    @staticmethod
    def _with_draws(members: DataFrame, sets: DataFrame) -> DataFrame:
        return lookup(sets, members, "set_id", "inner", spread_by="set_id")

    def _chances_by_shared_draws(self) -> np.ndarray:
        """Return the binomial PMF of the number of signature matches for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(N_DRAWS, k) * p**k * q ** (N_DRAWS - k)
                for k in range(N_DRAWS + 1)
            ]
        )


def _mean_similarity(sample: Column) -> Column:
    """Estimate mean Jaccard similarity as the fraction of matches between consecutive signatures in the sample."""

    def count_matches(signature: Column, i: Column) -> Column:
        return size(
            F.filter(
                signature, lambda token, k: token == sample[(i + 1) % size(sample)][k]
            )
        )

    return aggregate(
        transform(sample, count_matches), lit(0), lambda acc, x: acc + x
    ) / (N_DRAWS * size(sample))
