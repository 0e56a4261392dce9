"""Name normalization and clusters of misspelt university names.

Keys are computed on distinct texts (see ``podium.functions.names``), never on
every row. Misspelling clusters link keys at edit distance one without
comparing all pairs of names:

* two keys of equal length that differ at one position ``i`` become equal
  when position ``i`` is deleted from both, so keys are grouped by
  (position, deleted-variant) and each group, whose members are all one
  substitution apart, is linked to its smallest member;
* a key one longer than another becomes that key when one position is
  deleted, so deleted variants are equi-joined to the keys themselves.

Variants are compared through two independent 64-bit and 32-bit hashes, and
every link is re-checked with ``levenshtein(a, b, 1)``. Clusters are the
connected components of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.names import with_name_keys
from podium.operators.components import connected_components


def university_keys(warehouse: DataFrame, column: str = "university") -> DataFrame:
    """(raw text, name_key, rows) for each distinct non-null text of ``column``."""
    texts = warehouse.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(
        F.count("*").alias("rows")
    )
    return with_name_keys(texts, "raw")


def normalize_university_names(warehouse: DataFrame) -> DataFrame:
    """One row per name key: variants, rows and the most common spelling."""
    keyed = university_keys(warehouse)
    return keyed.groupBy("name_key").agg(
        F.count("*").alias("variants"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min_by("raw", F.struct(-F.col("rows"), F.col("raw"))).alias("most_common"),
    )


def replaced_spellings(warehouse: DataFrame, column: str) -> DataFrame:
    """Texts of ``column`` that are not the most common spelling of their name, which replaces them."""
    keyed = university_keys(warehouse, column)
    best = keyed.groupBy("name_key").agg(
        F.min_by("raw", F.struct(-F.col("rows"), F.col("raw"))).alias("replacement")
    )
    return keyed.join(best, "name_key").where(F.col("raw") != F.col("replacement")).select(
        F.lit(column).alias("column_name"), F.col("raw").alias("spelling"), "replacement", "rows"
    )


def with_one_spelling(warehouse: DataFrame, replaced: DataFrame, column: str) -> DataFrame:
    """Put the replacements of ``replaced_spellings`` into ``column``; other texts and nulls stay."""
    new = replaced.where(F.col("column_name") == column).select(F.col("spelling").alias(column), "replacement")
    return warehouse.join(new, column, "left").withColumn(
        column, F.coalesce("replacement", column)
    ).select(*warehouse.columns)


def normalize_country_names(warehouse: DataFrame) -> DataFrame:
    """Entries per folded country name; a null country keeps a null key."""
    texts = warehouse.groupBy(F.col("country").alias("raw")).agg(F.count("*").alias("rows"))
    keyed = with_name_keys(texts, "raw")
    return keyed.groupBy("name_key").agg(
        F.count("raw").alias("variants"), F.sum("rows").cast("bigint").alias("teams")
    )


_VARIANTS = """
filter(transform(sequence(1, length(name_key)),
  i -> named_struct('pos', i,
        'h1', xxhash64(concat(substring(name_key, 1, i - 1), substring(name_key, i + 1))),
        'h2', hash(concat(substring(name_key, 1, i - 1), substring(name_key, i + 1))))),
  v -> length(name_key) > 0)
"""


def edit_distance_links(keys: DataFrame) -> DataFrame:
    """Edges (a, b) between distinct keys at edit distance one (a connected
    subset of all such pairs, enough for the components)."""
    variants = keys.select("name_key", F.length("name_key").alias("len"), F.explode(F.expr(_VARIANTS)).alias("v"))
    variants = variants.select("name_key", "len", "v.pos", "v.h1", "v.h2")

    # Substitutions: same length, same deleted position, same variant.
    groups = variants.groupBy("len", "pos", "h1", "h2").agg(F.min("name_key").alias("center"))
    subs = (
        variants.join(groups, ["len", "pos", "h1", "h2"])
        .where(F.col("name_key") != F.col("center"))
        .select(F.col("name_key").alias("a"), F.col("center").alias("b"))
    )
    # Insertions and deletions: a deleted variant equals another key.
    whole = keys.select(
        F.col("name_key").alias("b"), F.xxhash64("name_key").alias("h1"), F.hash("name_key").alias("h2")
    )
    indels = variants.join(whole, ["h1", "h2"]).select(F.col("name_key").alias("a"), "b")
    links = subs.union(indels).where(F.levenshtein("a", "b", 1) == 1)
    return links.distinct()


def university_name_clusters(warehouse: DataFrame) -> DataFrame:
    """Clusters of name keys linked by chains of one-character edits."""
    keys = (
        university_keys(warehouse)
        .groupBy("name_key")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .checkpoint()
    )
    links = edit_distance_links(keys.select("name_key"))
    comp = connected_components(links).withColumnRenamed("v", "name_key")
    return keys.join(comp, "name_key", "left").select(
        "name_key", F.coalesce("label", "name_key").alias("cluster"), "rows"
    )
