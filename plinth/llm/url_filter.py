"""URL filter: explicit rules first, then the purity of each host's path templates.

The paths of a host form a tree.  Segments that vary from page to page, such
as numbers and titles, become wildcards, so that a branch of the tree is a
template like ``/news/*``.  Branches of one host that have the same shape and
about the same share of unwanted URLs are merged, which lets small branches
support each other.  A template is rejected when the smoothed share of
unwanted URLs among its labelled ones is high: a single odd word doesn't
condemn a page of a decent section, and a page without any such word goes if
the rest of its section is unwanted.

Everything runs on DataFrame functions.  A host may hold any share of the
pages: rows are counted before they are shuffled, and looked up in place
where a branch is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.operators.joins import lookup
from plinth.sources import storage

# (host, path, verdict).
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Words that mark a URL as unwanted when they stand by themselves in its host or path.
UNWANTED = (
    "ads adserver adult bet bets betting casino casinos cialis escort escorts gambling lottery nude nudes payday"
    " pills poker porn porno sex slots spam viagra warez xxx"
).split()

# Segments of a path that are told apart; all that follow count as one.
DEPTH = 3
# Longer segments are titles, which vary like numbers do.
LONGEST_NAME = 40
# A value of a segment is part of a template if at least so many pages share it.
SUPPORT = 5
# Branches are merged if the arcsine transforms of their shares fall in one interval of this width.
ALIKE = 0.5
# Smoothed share of unwanted URLs from which on a template is rejected.
REJECTED = 0.7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty if it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; both null if none does.

    A rule fits its host and all subdomains, for paths that start with its
    own.  Of two rules of the same length the one with the longer host counts.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_host, own_path, own_verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(own_path)
        name, verdict = F.when(fits, own_host + own_path).otherwise(name), F.when(fits, own_verdict).otherwise(verdict)
    return name, verdict


def has_unwanted_word(host: Column, path: Column) -> Column:
    return F.concat_ws("/", host, path).rlike(rf"(?i)(?<![a-z0-9])(?:{'|'.join(UNWANTED)})(?![a-z0-9])")


def _smoothed(unwanted: Column, labelled: Column) -> Column:
    return (unwanted + 0.5) / (labelled + 1)


def _templates(branches: DataFrame) -> DataFrame:
    """Replace ``rest``, the segments of every branch, by ``template``, in which rare ones are wildcards."""
    branches = branches.withColumn("template", F.col("host"))
    for _ in range(DEPTH):
        # Nulls are skipped: branches that end here keep their template.
        inner = F.concat_ws("/", "template", F.get("rest", F.lit(0)))
        branches = storage.durable(branches.withColumn("inner", inner))
        values = storage.durable(branches.groupBy("inner").agg(F.count(F.lit(1)).alias("n"), F.sum("pages").alias("pages")))
        common = values.filter(F.col("pages") >= SUPPORT).select("inner", F.lit(True).alias("common"))
        branches = lookup(branches, common, "inner", "left", values.select("inner", "n"))
        template = F.when(F.size("rest") == 0, F.col("template")).when(F.col("common"), F.col("inner")).otherwise(F.concat("template", F.lit("/*")))
        branches = branches.withColumns({"template": template, "rest": F.slice("rest", 2, DEPTH)}).drop("inner", "common")
    return storage.durable(branches.withColumn("template", F.concat_ws("/", "template", "rest")).drop("rest"))


def rejected_branches(urls: DataFrame) -> DataFrame:
    """The ``branch`` values whose template is mostly unwanted.

    ``urls`` has host, branch, segments and unwanted, which is null for URLs without a label.
    """
    counts = [F.count(F.lit(1)).alias("pages"), F.count("unwanted").alias("labelled"), F.count_if("unwanted").alias("bad")]
    branches = _templates(urls.groupBy("host", "branch", F.col("segments").alias("rest")).agg(*counts))
    templates = branches.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    # Names of fixed segments don't belong to the shape.
    path = F.expr("substr(template, length(host) + 1)")
    angle = 2 * F.asin(F.sqrt(_smoothed(F.col("bad"), F.col("labelled"))))
    alike = {"shape": F.regexp_replace(path, r"[^/*]+", "?"), "interval": F.floor(angle / ALIKE)}
    merged = templates.withColumns(alike).groupBy("host", *alike).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    merged = merged.filter(_smoothed(F.col("bad"), F.col("labelled")) >= REJECTED).select("host", *alike)
    rejected = templates.withColumns(alike).join(merged, ["host", *alike], "left_semi").select("template")
    return lookup(branches.select("template", "branch"), storage.durable(rejected), "template").select("branch")


def judged(urls: DataFrame, rules: list[tuple[str, str, str]], unwanted: Column | None = None) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a ``url``.

    ``unwanted`` labels URLs for the templates: true, false, or null where
    nothing is known; by default a URL is unwanted if it has one of the words
    in UNWANTED.  It may use the columns of ``urls``.  The longest rule that
    fits a URL decides; without one, its template does, and a template
    without labels is allowed.  Null and empty URLs and those without ``://``
    have an empty host and path and are judged like any others.  All rows and
    other columns are kept; columns called host, path, rule or verdict are
    replaced.
    """
    host, path = host_and_path(F.col("url"))
    label = has_unwanted_word(F.col("host"), F.col("path")) if unwanted is None else F.col("label")
    rows = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), *([] if unwanted is None else [unwanted.alias("label")]))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    varies = lambda s: s.rlike("[0-9]") | (F.length(s) > LONGEST_NAME)
    parts = F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, DEPTH + 1)
    parts = F.transform(parts, lambda s, i: F.when((i == DEPTH) | varies(s), "*").otherwise(s))
    rows = rows.select("row", "host", "path", rule.alias("rule"), verdict.alias("verdict"), label.alias("unwanted"), parts.alias("segments"))
    rows = storage.durable(rows.withColumn("branch", F.concat_ws("/", "host", "segments")))
    rejected = storage.durable(rejected_branches(rows)).withColumn("by_template", F.lit("block"))
    rows = lookup(rows, rejected, "branch", "left")
    others = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.select(*others, "host", "path", "rule", F.coalesce("verdict", "by_template", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judged(tables.pages(spark, data_dir).select("page_id", "url"), RULES)
