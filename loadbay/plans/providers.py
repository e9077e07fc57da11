"""Providers over time, and their registrations in the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.values import plain_words, read_timestamp
from loadbay.operators.components import components
from loadbay.plans import jobs
from loadbay.plans.load import run_load
from loadbay.session import checkpoint_dir, shared_table
from loadbay.sources.landing import LandingZone

ROSTER_ATTRIBUTES = [
    "legal_name", "entity_type", "enumeration_date", "practice_state", "postal_code", "phone_num", "taxonomy_pct",
]


def validity_periods(rows: DataFrame, key: str, time: str, attributes: list[str]) -> DataFrame:
    """For each ``key`` the periods over which ``attributes`` stayed the same, as ``valid_from`` and ``valid_to``.

    Of rows with one key and time, the greatest attributes count (nulls lowest).  The last period is open:
    its ``valid_to`` is null.  Repeated rows change nothing, and go before the shuffle.
    """
    states = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, F.col(time).alias("valid_from"))
    states = states.agg(F.max(F.struct(*attributes)).alias("_state"))
    order = Window.partitionBy(key).orderBy("valid_from")
    changed = states.withColumn("_before", F.lag("_state").over(order)).where("_before IS NULL OR NOT _state <=> _before")
    periods = changed.withColumn("valid_to", F.lead("valid_from").over(order))
    return periods.select(key, "valid_from", "valid_to", *[f"_state.{c}" for c in attributes])


def provider_roster_history(spark: SparkSession, root: str) -> DataFrame:
    """What the rosters said about each provider, and from when until when."""
    roster = spark.table(run_load(jobs.context(spark, root), jobs.PROVIDER_ROSTER).table)
    dated = roster.withColumn("last_update", read_timestamp(F.col("last_update")))
    return validity_periods(dated, "provider_num", "last_update", ROSTER_ATTRIBUTES)


def roster_registry_check(spark: SparkSession, root: str) -> DataFrame:
    """For each provider's current entry, how many registrations bear its name in its state.

    Registrations are counted by name and state first, so a common name adds no rows to the join.
    """
    current = provider_roster_history(spark, root).where("valid_to IS NULL").select("provider_num", "legal_name", "practice_state")
    registered = jobs.load_registrations(spark, root)
    counts = registered.groupBy(plain_words(F.col("legal_name")).alias("_name"), plain_words(F.col("state_code")).alias("_state")).agg(
        F.count("*").alias("registrations"), F.count_if("is_active").alias("active_registrations")
    )
    entries = current.withColumn("_name", plain_words(F.col("legal_name"))).withColumn("_state", plain_words(F.col("practice_state")))
    found = entries.join(counts, ["_name", "_state"], "left").na.fill(0, ["registrations", "active_registrations"])
    return found.select("provider_num", "legal_name", "practice_state", "registrations", "active_registrations")


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow links ``node`` -> ``next`` to their end: ``node``, ``end`` and ``steps``; both null on the way to a cycle.

    Each node has one link at most.  Every round doubles the distance covered, so a chain of a million links takes
    twenty rounds.  If a round finishes no node, the others run in circles: on a chain that ends, some
    node always has just the length that the round reaches.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    reached = links.where("node IS NOT NULL AND next IS NOT NULL").select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done"))
    reached, before = reached.checkpoint(), None
    while True:
        ahead = reached.select(F.col("node").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"), F.col("done").alias("_done"))
        joined = reached.where("NOT done").join(ahead, "end", "left")
        ended = F.col("_end").isNull()
        further = joined.select(
            "node", F.coalesce("_end", "end").alias("end"), F.when(ended, F.col("steps")).otherwise(F.col("steps") + F.col("_steps")).alias("steps"),
            (ended | F.col("_done")).alias("done"),
        )
        reached = reached.where("done").union(further).checkpoint()
        left = reached.where("NOT done").count()
        if left in (0, before):
            break
        before = left
    return reached.select("node", F.when(F.col("done"), F.col("end")).alias("end"), F.when(F.col("done"), F.col("steps")).alias("steps"))


def registration_successors(spark: SparkSession, root: str) -> DataFrame:
    """The registration that stands today for each replaced one, or why there is none."""
    registrations = LandingZone(spark, root).table("registrations").select("reg_id", "replaced_by")
    ends = chain_ends(registrations.select(F.col("reg_id").alias("node"), F.col("replaced_by").alias("next")))
    found = ends.join(registrations.select(F.col("reg_id").alias("end"), F.lit(True).alias("known")), "end", "left")
    outcome = F.when(F.col("end").isNull(), "cycle").when(F.col("known"), "current").otherwise("missing")
    current = outcome == "current"
    return found.select(
        F.col("node").alias("reg_id"), outcome.alias("outcome"),
        F.when(current, F.col("end")).alias("current_reg_id"), F.when(current, F.col("steps").cast("int")).alias("steps"),
    )


def one_edit_apart(names: DataFrame, keys: list[str]) -> DataFrame:
    """Links ``a``, ``b`` that connect any two ``node`` whose ``name`` is one edit apart and whose ``keys`` are equal.

    Names are distinct within their keys.  Each is dealt out whole and once without each character.  Names that
    agree without the character at the same place differ by a replacement; a whole name that equals another
    without a character, by an insertion.  So names are never compared pairwise, however many share their keys.
    """
    places = F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place")
    rest = F.when(F.col("place") == 0, F.col("name")).otherwise(
        F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    )
    dealt = names.select(*keys, "node", "name", places).select(*keys, "node", "place", rest.alias("rest"))
    same_rest = Window.partitionBy(*keys, "rest")
    whole = F.max(F.when(F.col("place") == 0, F.col("node"))).over(same_rest)
    replaced = F.min("node").over(Window.partitionBy(*keys, "rest", "place"))
    met = dealt.select("node", F.array(whole, replaced).alias("met"))
    links = met.select("node", F.explode("met").alias("b"))
    return links.where("b <> node").select(F.col("node").alias("a"), "b").distinct()


def similar_groups(rows: DataFrame, id_column: str, name_column: str, keys: list[str]) -> DataFrame:
    """Groups of two or more rows that agree in ``keys`` and have equal names, or names linked by steps of one edit.

    Case and extra spaces of names don't matter; rows with a null name or key are in no group.  Gives each
    row's id, the smallest id of its group as ``group_id`` and the ``group_size``.
    """
    known = rows.dropna(subset=[id_column, name_column, *keys]).select(id_column, *keys, plain_words(F.col(name_column)).alias("name"))
    names = shared_table(known.groupBy(*keys, "name").agg(F.min(id_column).cast("long").alias("node"), F.count("*").alias("rows")))
    grouped = names.join(components(one_edit_apart(names, keys)), "node", "left").withColumn("group_id", F.coalesce("root", "node"))
    sizes = grouped.groupBy("group_id").agg(F.sum("rows").alias("group_size")).where("group_size > 1")
    return known.join(grouped.join(sizes, "group_id"), [*keys, "name"]).select(id_column, "group_id", "group_size")


def duplicate_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations that are probably one provider's, despite typing errors in its name."""
    return similar_groups(LandingZone(spark, root).table("registrations"), "reg_id", "legal_name", ["entity_type", "state_code"])


REGISTRATION_SUCCESSORS_SQL = """
WITH RECURSIVE walk AS (
  SELECT reg_id, replaced_by AS target, 1 AS steps, [reg_id] AS passed FROM registrations WHERE replaced_by IS NOT NULL
  UNION ALL
  SELECT w.reg_id, r.replaced_by, w.steps + 1, list_append(w.passed, r.reg_id)
  FROM walk w JOIN registrations r ON r.reg_id = w.target
  WHERE r.replaced_by IS NOT NULL AND NOT list_contains(w.passed, w.target)
), ends AS (
  SELECT reg_id, max_by(target, steps) AS target, max(steps) AS steps, list_contains(max_by(passed, steps), max_by(target, steps)) AS circles
  FROM walk GROUP BY reg_id
)
SELECT e.reg_id,
       CASE WHEN circles THEN 'cycle' WHEN r.reg_id IS NULL THEN 'missing' ELSE 'current' END AS outcome,
       CASE WHEN NOT circles AND r.reg_id IS NOT NULL THEN e.target END AS current_reg_id,
       CASE WHEN NOT circles AND r.reg_id IS NOT NULL THEN CAST(steps AS INTEGER) END AS steps
FROM ends e LEFT JOIN registrations r ON r.reg_id = e.target
"""
