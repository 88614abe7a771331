"""Allow and block rules for URLs, matched in one sweep over sorted hosts.

A host is written with its labels reversed and a dot at the end, so that a rule's
host and all its subdomains form one interval of keys.  Intervals are nested or
apart.  Their starts and ends are put in order together with the hosts of the
URLs; at each point a stack of rules is active, and a host takes the stack of the
last start or end before it.  Of its rules, the longest whose path begins the
URL's path decides.

Keys are dealt out by range, so tasks sweep parts of the order; what is active at
the start of a part comes from the last start or end before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.session import stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _turns(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules that are active from each start or end of a rule's interval on."""
    rules = rules.where("host <> '' and path is not null and verdict is not null").distinct()
    rules = rules.select(_key(_labels(F.col("host"))).alias("key"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path",
        "verdict").alias("entry"))
    outer = F.transform(F.sequence(F.lit(2), F.size(F.split("key", r"\."))),
                        lambda n: _key(F.slice(F.split("key", r"\."), F.lit(1), n - 1)))
    around = rules.select("key").distinct().select(F.col("key").alias("inner"), F.explode(outer).alias("key"))
    stacks = (around.join(rules, "key")
                    .groupBy("inner").agg(F.collect_list("entry").alias("stack"),
                                          F.collect_list(F.when(F.col("key") != F.col("inner"), F.col("entry")))
                                          .alias("outer")))
    end = F.concat(F.expr("left(inner, length(inner) - 1)"), F.lit("/"))  # the character after the dot
    return (stacks.select(F.col("inner").alias("key"), "stack")
                  .unionByName(stacks.select(end.alias("key"), F.col("outer").alias("stack"))))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack) of the distinct hosts in column ``host`` that lie in a rule's interval."""
    turns = _turns(rules)
    hosts = hosts.select("host").distinct().select(_key(_labels(F.col("host"))).alias("key"), "host")
    placed = stored(turns.select("key", F.lit(None).cast("string").alias("host"), "stack")
                         .unionByName(hosts.select("key", "host", F.lit(None).cast(turns.schema["stack"].dataType)
                                                   .alias("stack")))
                         .repartitionByRange("key").withColumn("part", F.spark_partition_id()), "url_hosts")
    # One row for each part.
    last = placed.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    before = last.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    sweep = Window.partitionBy("part").orderBy("key", F.col("host").isNotNull())
    return (placed.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null")
                  .join(before, "part").select("host", F.coalesce("stack", "before").alias("stack"))
                  .where(F.size("stack") > 0))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has (host, path, verdict).  A rule fits its host and the host's
    subdomains if the URL's path starts with the rule's; the longest decides, a
    tie goes to the last in alphabetical order.  Without a rule, ``rule`` is null
    and the verdict ``default``.  A null URL has an empty host and path.  Columns
    of ``pages`` with these four names are replaced.
    """
    given = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
    stacks = active_rules(parts.select(F.col("_host").alias("host")), rules).withColumnRenamed("host", "_rule_host")
    found = F.array_max(F.filter("stack", lambda r: F.startswith("_path", r["path"])))
    return (parts.join(stacks, parts["_host"] == stacks["_rule_host"], "left").withColumn("_found", found)
                 .select(*given, F.col("_host").alias("host"), F.col("_path").alias("path"), "_found.rule",
                         F.coalesce("_found.verdict", F.lit(default)).alias("verdict")))
