"""Deduplicate documents by the Jaccard similarity of their word n-grams, keeping one document per cluster.

1. A single scan computes a MinHash sketch of every text. Exact duplicates collapse into one n-gram set, so a million
   of them cost no more to compare than one.
2. :class:`ChosenPathConfig` assigns the sets to buckets. A bucket that remains oversized holds many similar texts.
   Those that are provably all linked form a clique, whose links are counted without pairwise comparisons.
3. The remaining sketches are compared within each bucket, with large buckets split into tiles across tasks. A pair
   that shares several buckets is only considered in the first.
4. Texts that have a candidate are shuffled into small groups, where their exact similarity is computed.

No intermediate table of pairs is built: candidates are encoded as bitmasks, and each group emits only a link count
and one connecting edge per set. Words are split on ASCII whitespace, with A to Z lowercased. A text of fewer than
``n`` words is a single n-gram, and all texts without words, including nulls, are duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from chalkline.functions.numeric import null_to_zero
from chalkline.llm import ngram_sets
from chalkline.llm.chosen_path import ChosenPathConfig
from chalkline.llm.components import connected_components
from chalkline.llm.tasks import (
    Columns,
    add_text_columns,
    map_groups,
    to_valid_utf8,
    temp_column_name,
)
from chalkline.operators.lookup import lookup
from chalkline.scratch import materialize_and_clean_up, materialize

NGRAM_WORDS = 5

_SET_KEYS = ["set_id", "text_hash"]
_SETS_PER_CONSENSUS = 32
# Rows whose id occurs more often than this are deduplicated before their text is shuffled.
_MAX_DUPLICATES_PER_ID = 3
# Small slices keep the hashes in the CPU cache while all the MinHash draws are computed.
_SKETCH_BYTES = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, n: int = NGRAM_WORDS, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``. Empty input gives empty output.

    Two rows are linked if the Jaccard similarity of their n-grams is at least ``search.threshold``.
    ``n_links`` counts a row's links, and ``class_id`` is the smallest id in its connected component.
    Rows with the same id belong to the same cluster. A row with a null id has no links and a null ``class_id``.
    """

    def compute_clusters() -> DataFrame:
        corpus = _Corpus(docs, n, search)
        links = materialize(corpus.link_totals())
        clusters = connected_components(
            links.select(col("set_id").alias("a"), col("hub").alias("b"))
        )
        totals = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        sets = corpus.sets.join(
            totals.join(clusters.toDF("set_id", "class_id"), "set_id", "left"),
            "set_id",
            "left",
        )
        linked_sets = sets.select(
            "sum_1",
            "sum_2",
            coalesce("class_id", "set_id").alias("class_id"),
            (null_to_zero("n_links") + col("copies") - 1).alias("n_links"),
        ).where(col("n_links") > 0)
        has_id = isnotnull("doc_id")
        return lookup(
            corpus.rows, linked_sets, ["sum_1", "sum_2"], spread_by="doc_id"
        ).select(
            "doc_id",
            when(has_id, coalesce("class_id", "doc_id")).alias("class_id"),
            null_to_zero(when(has_id, col("n_links"))).alias("n_links"),
        )

    return materialize_and_clean_up(docs.sparkSession, compute_clusters)


def find_similar_pairs(
    docs: DataFrame, n: int = NGRAM_WORDS, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``left_id`` < ``right_id`` and ``similarity`` for linked distinct texts, using each text's smallest id."""
    return _Corpus(docs, n, search).verified(
        ngram_sets.link_pairs, ngram_sets.LINK_PAIRS_SCHEMA
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = NGRAM_WORDS, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest id per :func:`cluster_near_duplicates` cluster, and all null-id rows."""
    by_id = (
        cluster_near_duplicates(docs, n, search)
        .where(isnotnull("doc_id"))
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        (F.min("class_id") == col("doc_id")).alias("stays"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.where(~col("stays") | (col("n_rows") > 1)))
    row_col = temp_column_name()
    rows = docs.select("doc_id", struct("*").alias(row_col))
    join_on_id = partial(
        lookup,
        rows,
        keys="doc_id",
        spread_by=f"{row_col}.text",
        stored=True,
        few_match=True,
    )
    deduped = join_on_id(duplicate_ids.select("doc_id"), how="left_anti")
    repeated_ids = duplicate_ids.where("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        ties = join_on_id(repeated_ids, how="left_semi")
        deduped = deduped.unionByName(
            ties.groupBy("doc_id").agg(
                min_by(row_col, to_valid_utf8(f"{row_col}.text")).alias(row_col)
            )
        )
    return deduped.select(f"{row_col}.*")


def _collapse_skewed_duplicates(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate heavily repeated rows map-side. Texts are joined by id, so all repeats would land in one group."""
    hot_ids = materialize(
        ids.dropna()
        .groupBy("doc_id")
        .count()
        .where(col("count") > _MAX_DUPLICATES_PER_ID)
    )
    if hot_ids.isEmpty():
        return texts
    join_on_id = partial(
        lookup,
        texts,
        hot_ids,
        "doc_id",
        spread_by="text_hash",
        source=ids,
        stored=True,
        few_match=True,
    )
    return join_on_id("left_anti").unionByName(
        materialize(join_on_id("left_semi").distinct())
    )


class _Corpus:
    """A sketched corpus: ``rows`` with two checksums that identify duplicates, the distinct ``sets``, and their buckets."""

    def __init__(self, docs: DataFrame, n: int, search: ChosenPathConfig):
        self._n, self._search = n, search
        texts = docs.select(
            col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
        )
        sketches = add_text_columns(
            texts,
            partial(ngram_sets.sketch, n),
            ngram_sets.SKETCH_SCHEMA,
            slice_bytes=_SKETCH_BYTES,
        )
        sketches = materialize(sketches.drop("text"))
        self._texts = _collapse_skewed_duplicates(
            texts, sketches.select("doc_id")
        ).withColumnRenamed("doc_id", "set_id")
        canonical = F.min(
            struct(
                col("doc_id").alias("set_id"),
                "text_hash",
                "n_grams",
                "draws",
                "signature",
            )
        )
        by_checksum = sketches.where(isnotnull("doc_id")).groupBy("sum_1", "sum_2")
        sets = (
            by_checksum.agg(count("*").alias("copies"), canonical.alias("first"))
            .select("*", "first.*")
            .drop("first")
        )
        self.rows = sketches.select("doc_id", "sum_1", "sum_2")
        self.sets = materialize(sets)
        self._buckets = search.buckets(self.sets)
        self._crowds = self._buckets.where(col("size") > search.bucket_size)

    def link_totals(self) -> DataFrame:
        """Return partial counts (``n_links``) of each set's links to other texts, with ``hub`` edges that connect them."""
        if self._crowds.isEmpty():
            return self.verified(ngram_sets.link_totals, ngram_sets.LINK_TOTALS_SCHEMA)
        cliques = materialize(self._cliques())
        totals = cliques.groupBy("clique").agg(
            F.min("set_id").alias("hub"), F.sum("copies").alias("total")
        )
        clique_links = lookup(cliques, totals, "clique", spread_by="set_id")
        clique_links = clique_links.select(
            "set_id", "hub", (col("total") - col("copies")).alias("n_links")
        )
        return self.verified(
            ngram_sets.link_totals, ngram_sets.LINK_TOTALS_SCHEMA, cliques
        ).unionByName(clique_links)

    def verified(
        self,
        report: Callable[..., Columns],
        result: str,
        cliques: DataFrame | None = None,
    ) -> DataFrame:
        """Verify candidate pairs, excluding those within ``cliques``, and apply ``report`` to the confirmed links."""
        find_fn = partial(
            ngram_sets.find_candidates, self._search.fewest_shared_draws()
        )
        candidates = materialize(
            map_groups(
                self._tiles(cliques),
                ["tile"],
                ["set_id"],
                find_fn,
                ngram_sets.CANDIDATE_SCHEMA,
            )
        )
        verify_fn = partial(ngram_sets.verify, self._n, self._search.threshold, report)
        return map_groups(
            self._with_texts(candidates),
            ["tile", "group"],
            ["place"],
            verify_fn,
            result,
        )

    def _with_texts(self, stored: DataFrame) -> DataFrame:
        joined = lookup(
            self._texts,
            stored,
            _SET_KEYS,
            "inner",
            spread_by="text_hash",
            source=self.sets,
            stored=True,
            few_match=True,
        )
        return joined.withColumn("text", to_valid_utf8("text"))

    def _cliques(self) -> DataFrame:
        """Hash each set into a small group of its largest oversized bucket, and find cliques by per-group consensus."""
        largest_bucket = max_by("bucket", struct("size", "bucket")).alias("bucket")
        members = (
            self._crowds.groupBy("set_id")
            .agg(largest_bucket)
            .join(self.sets.select(*_SET_KEYS, "copies"), "set_id")
        )
        members = materialize(members)
        n_groups = greatest(floor(count("*") / _SETS_PER_CONSENSUS), lit(1)).alias(
            "n_groups"
        )
        salted = lookup(
            members,
            members.groupBy("bucket").agg(n_groups),
            "bucket",
            spread_by="set_id",
        )
        salted = materialize(
            salted.withColumn("group", pmod(xxhash64("set_id"), "n_groups"))
        )
        find_fn = partial(ngram_sets.find_cliques, self._n, self._search.threshold)
        return map_groups(
            self._with_texts(salted),
            ["bucket", "group"],
            [],
            find_fn,
            ngram_sets.CLIQUE_SCHEMA,
        ).distinct()

    def _tiles(self, cliques: DataFrame | None) -> DataFrame:
        """Replicate each set to its tiles. A tile compares one block of a bucket with itself or with another block.

        The largest clique of an oversized bucket occupies its own trailing blocks, which are not compared with each other.
        """
        buckets = self._buckets.groupBy("set_id").agg(
            collect_set(struct("bucket", "size")).alias("buckets")
        )
        members = self.sets.drop("draws").join(buckets, "set_id")
        if cliques is None:
            null_columns = dict.fromkeys(
                ["clique", "main_clique", "main_size"], lit(None).cast("bigint")
            )
            members = members.select("*", inline("buckets")).withColumns(null_columns)
        else:
            clique_sizes = (
                self._crowds.join(cliques, "set_id").groupBy("bucket", "clique").count()
            )
            main_clique_aggs = max_by("clique", "count").alias("main_clique"), F.max(
                "count"
            ).alias("main_size")
            members = lookup(
                members,
                cliques.drop("copies"),
                _SET_KEYS,
                spread_by="set_id",
                source=self.sets,
                stored=True,
            )
            members = members.select("*", inline("buckets"))
            main_cliques = materialize(
                clique_sizes.groupBy("bucket").agg(*main_clique_aggs)
            )
            members = lookup(
                members,
                main_cliques,
                "bucket",
                spread_by="set_id",
                source=self._buckets,
                stored=True,
            )

        def count_blocks(size: Column) -> Column:
            return when(col("size") <= max_size, 1).otherwise(
                greatest(ceil(2 * size / max_size), lit(1))
            )

        max_size = self._search.bucket_size
        id_hash = xxhash64("set_id")
        other_block = col("other")
        n_regular = count_blocks(col("size") - null_to_zero("main_size"))
        n_main = when(isnull("main_size"), 0).otherwise(count_blocks(col("main_size")))
        in_main_clique = col("clique") == col("main_clique")
        block = when(in_main_clique, n_regular + pmod(id_hash, n_main)).otherwise(
            pmod(id_hash, n_regular)
        )
        return (
            members.withColumns(
                {
                    "part": block,
                    "n_others": n_regular + when(in_main_clique, 0).otherwise(n_main),
                }
            )
            .withColumn(
                "earlier_buckets",
                F.filter("buckets.bucket", lambda bucket: bucket < col("bucket")),
            )
            .withColumn("other", explode(sequence(lit(0), col("n_others") - 1)))
            .withColumn(
                "tile",
                xxhash64(
                    "bucket", least("part", other_block), greatest("part", other_block)
                ),
            )
            .withColumn("side", signum(col("part") - other_block).cast("tinyint"))
            .withColumn("clique", coalesce("clique", lit(ngram_sets.NO_CLIQUE)))
            .select(
                "tile",
                "side",
                *_SET_KEYS,
                "copies",
                "clique",
                "n_grams",
                "signature",
                "earlier_buckets",
            )
        )
