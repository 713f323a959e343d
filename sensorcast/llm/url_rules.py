"""URL filters: the longest host and path rule that fits, found by a sorted sweep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage, let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _key(host: Column, path: Column) -> Column:
    """Host labels from the top domain down, then the path: a rule is a prefix of what it fits."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path)


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``verdict, rule`` from pairs such as ``("block", "example.org/es/")``."""
    pairs = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules))
    return spark.range(1).select(F.inline(pairs))


def _with_enclosing(rules: DataFrame) -> DataFrame:
    """Each rule's key with all rules whose key is a prefix of it, itself last: the sweep's stack at that key."""
    keyed = rules.where("rule is not null").select(
        _key(F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")).alias("key"), "rule", "verdict",
    ).groupBy("key").agg(F.min(F.struct("verdict", "rule")).alias("best")).select("key", "best.*")
    outer = keyed.select(F.struct(F.length("key").alias("size"), "key", "rule", "verdict").alias("entry"), F.col("key").alias("outer_key"))
    prefixes = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("prefix"))
    return (
        prefixes.join(outer, F.col("prefix") == F.col("outer_key"))
        .groupBy("key").agg(F.sort_array(F.collect_list("entry")).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    A rule ``host/path`` fits its host and all subdomains when the page's path
    starts with the rule's path; the longest fitting rule decides, and
    ``default`` applies where none fits.  Of two rules with one key the
    blocking one is dropped in favour of the allowing one.

    Keys put a rule directly before everything it fits in sort order.  Rules
    and URLs are sorted together across the cluster, and each URL takes the
    stack of nested rules that is open where it stands; the part of the stack
    it no longer starts with has been closed.  A URL is entered once for each
    of its parent domains, since a rule may name any of them.

    Null URLs have an empty host and path and fit no rule.  Repeated rows are
    all returned.  No rules, or no pages, is fine.
    """
    host, path = host_and_path(F.coalesce(F.col("url"), F.lit("")))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parsed.select("host", "path").where("host <> '' and path <> ''").distinct()
    labels = F.reverse(F.split("host", r"\."))
    parents = let(labels, lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda n: F.array_join(F.slice(x, F.lit(1), n), ".")))
    probes = places.select("host", "path", F.explode(parents).alias("top")).select(F.concat("top", "path").alias("key"), "host", "path")
    stacks = _with_enclosing(rules).select("key", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
    both = probes.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(stacks)
    # A rule sorts before a URL with the same key: its host is null.
    swept = cut_lineage(both.repartitionByRange("key", "host", "path").sortWithinPartitions("key", "host", "path").withColumn("part", F.spark_partition_id()))
    so_far = Window.partitionBy("part").orderBy("key", "host", "path").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        swept.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
        .select(F.col("part").alias("_part"), F.last("last", ignorenulls=True).over(earlier).alias("open_before"))
    )
    # One row per partition reaches the broadcast.
    found = (
        swept.withColumn("open", F.last("stack", ignorenulls=True).over(so_far)).where("host is not null")
        .join(F.broadcast(carried), F.col("part") == F.col("_part"))
        .withColumn("open", F.coalesce("open", "open_before"))
        .select("host", "path", F.try_element_at(F.filter("open", lambda r: F.startswith(F.col("key"), r["key"])), F.lit(-1)).alias("fit"))
        .where("fit is not null")
        .groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max("fit").alias("fit"))
    )
    return parsed.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
