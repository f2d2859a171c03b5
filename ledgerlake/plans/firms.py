"""The same firm across registries: groups linked by tax ID or name and address, and matches by similar names.

- ``firm_groups``    records of all registries that belong to one firm, through any chain of shared keys.
- ``name_matches``   likely tax registrations of penalised firms without a readable tax number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.ids import canonical_tax_id_of
from ledgerlake.operators.components import connected_components
from ledgerlake.plans.registry import valid_penalties
from ledgerlake.session import computed_once
from ledgerlake.sources.tables import Tables

LEAST_SIMILARITY_PERCENT = 75
WHITE_SPACE = r"(?U)\s"


def _text(column: str) -> Column:
    return F.nullif(F.trim(column), F.lit(""))


def registry_records(penalties: DataFrame, factories: DataFrame, tax: DataFrame) -> DataFrame:
    """Distinct (tax_id, name, address) of all three registries; blank texts and unreadable tax numbers are null."""
    sources = [(penalties, "FAC_UNIFORMNO", "FAC_NAME", "FAC_ADDRESS"), (factories, "owner_tax_no", "factory_name", "factory_address"),
               (tax, "tax_no", "business_name", "business_address")]
    return reduce(DataFrame.union, [rows.select(canonical_tax_id_of(rows, number).alias("tax_id"), _text(name).alias("name"), _text(address).alias("address"))
                                    for rows, number, name, address in sources]).distinct()


def firm_groups(records: DataFrame) -> DataFrame:
    """Each record with its firm's lowest tax ID (null if it has none) and number of tax IDs.

    Records belong together if they share a tax ID, or both name and address, directly or
    through other records.  Every record is linked to the first one with the same key, so a
    key shared by thousands of records costs one link each, not one per pair.
    """
    numbered = computed_once(records.withColumn("record", F.monotonically_increasing_id()))

    def links(*keys: str) -> DataFrame:
        known = numbered.dropna(subset=list(keys)).select("record", *keys)
        first = known.groupBy(*keys).agg(F.min("record").alias("first"), F.max("record").alias("last")).where("first < last").drop("last")
        return known.join(first, list(keys)).where("record > first").select("record", "first")

    firms = connected_components(links("tax_id").union(links("name", "address")))
    grouped = numbered.join(firms.withColumnRenamed("node", "record"), "record", "left").withColumn("firm", F.coalesce("component", "record"))
    ids = (grouped.where("tax_id is not null").select("firm", "tax_id").distinct().groupBy("firm")
           .agg(F.min("tax_id").alias("firm_id"), F.count("*").alias("tax_ids")))
    return grouped.join(ids, "firm", "left").select("tax_id", "name", "address", "firm_id", F.coalesce("tax_ids", F.lit(0)).cast("bigint").alias("tax_ids"))


def neighbouring_characters(name: str) -> Column:
    """The distinct pairs of neighbouring characters in a name of two or more."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda i: F.substring(name, i, F.lit(2))))


def similar_names(left: DataFrame, right: DataFrame, percent: int = LEAST_SIMILARITY_PERCENT) -> DataFrame:
    """All pairs of names (``left``, ``right``, ``similarity``) that share enough pairs of neighbouring characters.

    Both tables have one column of distinct names.  Similarity is the number of shared
    character pairs by the number of all.  Two names that reach ``percent`` must share some of
    their rarest pairs, so only names that do are compared, and endings that most names have
    lead to no comparison.  Names are compared where they meet, and only similar ones go on.
    """
    names = (left.toDF("name").withColumn("side", F.lit(0)).union(right.toDF("name").withColumn("side", F.lit(1)))
             .where(F.length("name") > 1).withColumn("pairs", neighbouring_characters("name")))
    spread = names.select("name", "side", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    uses = spread.groupBy("pair").agg(F.count("*").alias("uses"))
    # Above one half, names of several pairs must share two, and a name of one pair only resembles others of one.
    shared = 2 if percent > 50 else 1
    # A name may miss size - needed of its pairs, so ``shared`` more of them hold as many common ones.
    needed = F.ceil(F.col("size") * percent / 100)
    rare = F.transform(F.slice("ordered", F.lit(1), (F.col("size") - needed + shared).cast("int")), lambda p: p["pair"])
    keys = F.col("rare")
    if shared == 2:
        couples = F.flatten(F.transform("rare", lambda p, n: F.transform(F.slice("rare", n + 2, F.size("rare")), lambda q: F.concat(p, q))))
        keys = F.when(F.size("rare") > 1, couples).otherwise(keys)
    keyed = (spread.join(uses, "pair").groupBy("name", "side", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "pair"))).alias("ordered"))
             .select("name", "side", "size", rare.alias("rare")).select("name", "side", "size", F.explode(keys).alias("key")))
    a = keyed.where("side = 0").select("key", F.col("name").alias("left"), F.col("size").alias("left_size"))
    b = keyed.where("side = 1").select("key", F.col("name").alias("right"), F.col("size").alias("right_size"))
    close = 100 * F.least("left_size", "right_size") >= percent * F.greatest("left_size", "right_size")
    common = F.size(F.array_intersect(neighbouring_characters("left"), neighbouring_characters("right")))
    every = F.col("left_size") + F.col("right_size") - F.col("common")
    return (a.join(b, "key").where(close).withColumn("common", common).where(100 * F.col("common") >= percent * every)
            .select("left", "right", (F.col("common") / every).alias("similarity")).distinct())


def name_matches(penalties: DataFrame, tax: DataFrame) -> DataFrame:
    """Tax registrations whose name resembles that of a penalised firm without a readable tax number.

    White space and case don't count in names.  ``same_address`` tells whether one of the
    firm's penalties names the registration's address.
    """
    def plain(name: str) -> Column:
        return F.lower(F.regexp_replace(name, WHITE_SPACE, ""))

    unknown = valid_penalties(penalties)
    unknown = (unknown.where(canonical_tax_id_of(unknown, "FAC_UNIFORMNO").isNull() & F.col("FAC_NAME").isNotNull())
               .select(F.col("FAC_NAME").alias("fac_name"), plain("FAC_NAME").alias("left"), F.trim("FAC_ADDRESS").alias("address")).distinct())
    registered = tax.select(canonical_tax_id_of(tax, "tax_no").alias("tax_id"), "business_name", plain("business_name").alias("right"), F.trim("business_address").alias("address"))
    alike = similar_names(unknown.select("left").distinct(), registered.select("right").distinct())
    firms = unknown.select("fac_name", "left").distinct()
    seen = unknown.where("address is not null").select("fac_name", "address", F.lit(True).alias("seen")).distinct()
    return (firms.join(alike, "left").join(registered, "right").join(seen, ["fac_name", "address"], "left")
            .select("fac_name", "tax_id", "business_name", "similarity", F.coalesce("seen", F.lit(False)).alias("same_address")))


# ---------------------------------------------------------------- jobs


def run_registry_firm_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry record with the firm it belongs to."""
    t = Tables(spark, tables_dir)
    return firm_groups(registry_records(t.penalties, t.factory_registry, t.tax_registry))


def run_penalised_firm_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax registrations that penalised firms without a tax number may be."""
    t = Tables(spark, tables_dir)
    return name_matches(t.penalties, t.tax_registry)
