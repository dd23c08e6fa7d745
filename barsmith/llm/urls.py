"""Judge URLs by host and path rules, and by the purity of their site's path templates.

URLs that a rule covers are the labelled examples. Each host's paths form a tree of templates in which
variable segments are wildcards. A URL without a rule is blocked if enough of the labelled URLs of its
template are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scale import settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the host or a parent domain, else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def path_templates(counts: DataFrame, variety: int, least_support: int, depth: int) -> DataFrame:
    """Rows (host, shape, template, branch) for every distinct shape of a host's paths.

    The tree is grown from the root, one segment at a time. Where a template has more than ``variety``
    different next segments, those with fewer than ``least_support`` URLs become one wildcard, so what
    follows them is counted together. All beyond ``depth`` segments is one wildcard. ``branch`` is the
    template without its last segment.
    """
    segments = F.split(F.regexp_replace("shape", "^/", ""), "/", depth + 1)
    grown = counts.select("host", "shape", "urls", segments.alias("segments"), F.lit("").alias("template"), F.lit("").alias("branch"))
    levels = counts.agg(F.max(F.size(segments))).first()[0] or 0
    for level in range(1, levels + 1):
        segment = F.lit("**") if level > depth else F.try_element_at("segments", F.lit(level))
        grown = settled(grown.withColumn("segment", F.when(F.size("segments") >= level, segment)))
        support = grown.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("urls").alias("support"))
        varied = support.groupBy("host", "template").count().where(F.col("count") > variety).select("host", "template")
        rare = support.where(F.col("support") < least_support).join(varied, ["host", "template"], "left_semi")
        grown = grown.join(rare.withColumn("rare", F.lit(True)), ["host", "template", "segment"], "left")
        longer = F.concat("template", F.lit("/"), F.when(F.col("rare"), F.lit("*")).otherwise(F.col("segment")))
        grown = grown.select(
            "host",
            "shape",
            "urls",
            "segments",
            F.coalesce(longer, "template").alias("template"),
            F.when(F.col("segment").isNotNull(), F.col("template")).otherwise(F.col("branch")).alias("branch"),
        )
    return grown.select("host", "shape", "template", "branch")


def template_purity(leaves: DataFrame, prior: float, prior_weight: float, alike: float) -> DataFrame:
    """Add ``purity`` to templates (host, branch, template, known, blocked): their smoothed share of blocked URLs.

    Labelled templates of one branch whose share lies within ``alike`` standard errors of the branch's
    are merged: they have the share of the branch. All shares are drawn towards ``prior`` with the
    weight of ``prior_weight`` URLs, so a template without labelled URLs has that one, whatever its site.
    """
    labelled = leaves.where(F.col("known") > 0)
    branches = labelled.groupBy("host", "branch").agg(F.sum("known").alias("all_known"), F.sum("blocked").alias("all_blocked"))
    share = F.try_divide("all_blocked", "all_known")
    error = F.sqrt(share * (1 - share) / F.col("known"))
    similar = F.abs(F.try_divide("blocked", "known") - share) <= alike * error
    known, blocked = (F.when(similar, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("known", "blocked"))
    smoothed = (blocked + prior_weight * prior) / (known + prior_weight)
    purity = F.when(F.col("known") > 0, smoothed).otherwise(F.lit(prior)).alias("purity")
    return leaves.join(branches, ["host", "branch"], "left").select(*leaves.columns, purity)


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    block_purity: float = 0.5,
    variety: int = 20,
    least_support: int = 20,
    depth: int = 8,
    prior: float = 0.25,
    prior_weight: float = 10.0,
    alike: float = 2.0,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per page: key, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest one
    decides and ``rule`` names it. Other URLs have a null ``rule`` and are blocked if their
    template's ``purity`` (see :func:`template_purity`) reaches ``block_purity``. Runs of digits are
    always wildcards; :func:`path_templates` finds the others. Rows with null or malformed URLs have
    an empty host and path and are judged alike; repeated rows stay; other columns are left out. URLs
    are counted by template shape before anything is gathered by host.
    """
    host, path = host_and_path(F.col(url))
    chosen = longest_rule(rules, F.col("host"), F.col("path"))
    judged = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path")).withColumn("chosen", chosen)
    judged = judged.withColumn("shape", F.regexp_replace("path", r"[0-9]+", "*"))
    blocked = F.sum(F.when(F.col("chosen.verdict") == "block", 1).otherwise(0))
    shapes = settled(
        judged.groupBy("host", "shape").agg(F.count("*").alias("urls"), F.count("chosen").alias("known"), blocked.alias("blocked"))
    )
    tree = settled(path_templates(shapes, variety, least_support, depth))
    leaves = shapes.join(tree, ["host", "shape"]).groupBy("host", "branch", "template").agg(
        F.sum("known").alias("known"), F.sum("blocked").alias("blocked")
    )
    purity = template_purity(leaves, prior, prior_weight, alike)
    verdicts = settled(tree.join(purity, ["host", "branch", "template"]).select("host", "shape", "template", "purity"))
    method = F.when(F.col("purity") >= block_purity, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"]).select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("chosen.rule").alias("rule"),
        F.coalesce(F.col("chosen.verdict"), method).alias("verdict"),
        "template",
        "purity",
    )
