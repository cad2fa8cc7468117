"""Verdicts on URLs from rules and, where no rule fits, from path templates of each host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensia.llm.text import materialise

#: Weight of the wider template's purity, in labelled URLs.
PRIOR = 4.0
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 1.96

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``{rule, verdict}`` of the longest rule (host, path, verdict) that fits, or null."""
    found = F.lit(None)
    for own_host, own_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(own_path)
        found = F.when(fits, F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shape(segment: Column) -> Column:
    """Numbers and long hexadecimal names are values wherever they stand."""
    return F.when(segment.rlike(r"^[0-9]+(\.[a-z]+)?$|^[0-9a-fA-F-]{16,}$"), F.lit("*")).otherwise(segment)


def _usual_names(paths: DataFrame) -> DataFrame:
    """``host, path`` with ``names``: its segments, or ``*`` for those that only one host has."""
    parts = paths.select("host", "path", F.posexplode(F.split("path", "/")).alias("level", "part"))
    common = parts.groupBy("part").agg((F.min("host") < F.max("host")).alias("common"))
    name = F.when(F.col("common"), F.col("part")).otherwise(F.lit("*"))
    named = parts.join(common, "part").groupBy("host", "path").agg(F.array_sort(F.collect_list(F.struct("level", name.alias("name")))).alias("names"))
    return named.withColumn("names", F.col("names.name"))


def path_templates(paths: DataFrame) -> DataFrame:
    """``host, path, template, labelled, blocked`` for distinct shaped paths with their label counts.

    Level by level, segments under a branch of a host become ``*`` if their share of blocked URLs
    doesn't differ from that of their siblings.  A segment without labels beside labelled ones keeps
    its name, as the rules leave it out.  Under branches without any labels, a segment that other
    hosts have too is a name and any other a value, however many siblings it has.
    """
    tree, branch = paths.join(_usual_names(paths), ["host", "path"]).withColumns({"parts": F.split("path", "/"), "template": F.lit("")}), ["host", "template"]
    tree = materialise(tree, "url-tree")
    depth = tree.where("labelled > 0").agg(F.max(F.size("parts"))).first()[0] or 0
    for level in range(depth):
        here = tree.withColumns({"part": F.get("parts", F.lit(level)), "usual": F.get("names", F.lit(level))})
        children = here.where("part is not null").groupBy(*branch, "part", "usual").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
        parents = children.groupBy(*branch).agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
        rest, share = F.col("all_n") - F.col("n"), F.col("all_k") / F.nullif(F.col("all_n"), F.lit(0))
        gap = F.abs(F.col("k") / F.nullif(F.col("n"), F.lit(0)) - (F.col("all_k") - F.col("k")) / F.nullif(rest, F.lit(0)))
        error = F.sqrt(share * (1 - share) * (1 / F.nullif(F.col("n"), F.lit(0)) + 1 / F.nullif(rest, F.lit(0))))
        name = F.when(F.col("all_n") == 0, F.col("usual")).when(gap <= APART * error, F.lit("*")).otherwise(F.col("part"))
        named = children.join(parents, branch).select(*branch, "part", name.alias("name"))
        template = F.when(F.col("part").isNull(), F.col("template")).otherwise(F.concat_ws("/", "template", "name"))
        tree = materialise(here.join(named, [*branch, "part"], "left").withColumn("template", template).drop("part", "usual", "name"), "url-tree")
    # No label lies deeper, so what is left of each path needs no look at its siblings.
    below = F.slice("names", F.lit(depth + 1), F.greatest(F.size("names") - depth, F.lit(0)))
    return tree.select("host", "path", F.concat_ws("/", "template", below).alias("template"), "labelled", "blocked")


def blocked_share(templates: DataFrame) -> DataFrame:
    """``host, template, share``: smoothed share of blocked URLs among the labelled ones of a template.

    The same template on the wider domain, up to all hosts, counts as PRIOR labelled URLs.
    """
    own = templates.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    names = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(0), F.size(names)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(names, F.size(names) - i + 1, F.greatest(i, F.lit(0))), ".").alias("domain")))
    wide = own.select("host", "template", "n", "k", F.inline(domains))
    counts = wide.groupBy("depth", "domain", "template").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    overall = own.agg((F.sum("k") + 1) / (F.sum("n") + 2)).first()[0]
    steps = F.array_sort(F.collect_list(F.struct("depth", "n", "k")))
    share = F.aggregate(steps, F.lit(float(overall or 0.5)), lambda p, x: (x["k"] + PRIOR * p) / (x["n"] + PRIOR))
    return wide.select("host", "template", "depth", "domain").join(counts, ["depth", "domain", "template"]).groupBy("host", "template").agg(share.alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", max_blocked: float = 0.5) -> DataFrame:
    """Allow or block every URL by the longest fitting rule, or else by its path template.

    Returns ``<id_col>, host, path, rule, verdict, template, blocked_share``.  URLs under a rule
    are the labelled examples from which templates learn; a template whose smoothed share of
    blocked ones exceeds ``max_blocked`` is rejected.  A null URL, or one without ``://``, has an
    empty host and path.  Every row gets a verdict, repeated ones the same.
    """
    url = F.col(url_col)
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    shaped = F.array_join(F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), _shape), "/")
    judged = materialise(pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path")).select("*", found.alias("found"), shaped.alias("shaped")), "urls")
    labelled = F.col("found").isNotNull().cast("long")
    blocked = F.coalesce(F.col("found.verdict") == "block", F.lit(False)).cast("long")
    paths = judged.groupBy("host", F.col("shaped").alias("path")).agg(F.sum(labelled).alias("labelled"), F.sum(blocked).alias("blocked"))
    templates = path_templates(paths)
    known = templates.join(blocked_share(templates), ["host", "template"]).select("host", F.col("path").alias("shaped"), "template", "share")
    return judged.join(known, ["host", "shaped"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("share") > max_blocked, "block").otherwise("allow")).alias("verdict"),
        "template",
        F.col("share").alias("blocked_share"),
    )
