"""URL filter: fixed rules first, then verdicts learned for path templates of each host.

The paths of a host form a tree of segments.  Segments that vary (numbers, ids,
or a position where most pages differ) become a wildcard, which leaves a small
number of templates.  At each level, sibling branches whose shares of blocked
pages differ no more than by chance are merged.  If they differ more, those above and
those below their common share become one branch each.  A template's purity is the share of blocked
pages among the labelled ones, smoothed on the way down: every branch corrects
the share of the one above by its own pages.  Pure enough templates are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class TemplateRules:
    """``variable_share``: a position is a wildcard if that share of at least
    ``variable_least`` templates there have segments of their own.
    ``alike``: largest difference, in standard errors, of branches that merge.
    ``prior_weight``: labelled pages that the share of the branch above counts as.
    ``purity``: smoothed share of blocked pages from which a template is rejected."""

    variable_share: float = 0.5
    variable_least: int = 20
    alike: float = 2.0
    prior_weight: float = 5.0
    purity: float = 0.9


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` and for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains where the path
    starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _fixed_shape(path: Column) -> Column:
    """Segments of a path, those with a digit or of over 40 characters as ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), F.lit("*")).otherwise(s))


def template_verdicts(pages: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Templates of ``pages`` (``host``, ``shape``, ``blocked`` true, false or
    null if unlabelled): ``host, shape, template, labelled, purity, rejected``.

    Pages are counted by host and shape before anything else, so a host with a
    third of all pages is no hot key.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "path-shapes")
    counts = pages.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked"))
    counts.write.parquet(folder)
    shapes = spark.read.parquet(folder)

    at = shapes.select("host", "shape", F.posexplode("shape").alias("level", "segment"))
    at = at.withColumn("above", F.xxhash64(F.slice("shape", F.lit(1), F.col("level"))))
    node = ["host", "level", "above"]
    segments = at.groupBy(*node, "segment").agg(F.count("*").alias("n"))
    variable = segments.groupBy(*node).agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    variable = variable.where((F.col("n") >= rules.variable_least) & (F.col("different") > rules.variable_share * F.col("n")))
    marked = at.join(variable.select(*node, F.lit("*").alias("wild")), node, "left")
    part = F.struct("level", F.coalesce("wild", "segment").alias("segment"))
    named = marked.groupBy("host", "shape").agg(F.array_sort(F.collect_list(part))["segment"].alias("segments"))
    shapes = shapes.join(named, ["host", "shape"], "left").withColumn("segments", F.coalesce("segments", F.array().cast("array<string>")))
    template = F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template")
    judged = branch_purity(shapes.groupBy("host", "segments").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")), rules)
    judged = judged.withColumn("rejected", F.col("purity") >= rules.purity)
    return shapes.select("host", "shape", "segments", template).join(judged, ["host", "segments"]).drop("segments")


def branch_purity(templates: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """``host, segments, labelled, purity`` of templates with their numbers of ``labelled`` and ``blocked`` pages.

    All levels of all hosts are worked out at once: a branch is known by the
    hash of its segments, and only its counts are shuffled.
    """
    folder = run_dir(templates.sparkSession, "path-templates")
    templates.write.parquet(folder)
    templates = templates.sparkSession.read.parquet(folder)
    whole = templates.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0)).alias("p")).first().p

    def hashed(segments: int | Column) -> Column:
        return F.xxhash64(F.slice("segments", F.lit(1), segments))

    level = F.explode(F.sequence(F.lit(0), F.size("segments"))).alias("level")
    on_path = templates.select("host", "segments", "labelled", "blocked", level)
    on_path = on_path.withColumns({"node": hashed(F.col("level")), "parent": hashed(F.greatest(F.col("level") - 1, F.lit(0)))})
    node, family = ["host", "level", "node"], ["host", "level", "parent"]
    n, b, share = F.col("labelled"), F.col("blocked"), F.col("blocked") / F.nullif(F.col("labelled"), F.lit(0))
    nodes = on_path.groupBy(*node, "parent").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))

    # The chi-squared statistic of the siblings' shares, against its mean and deviation if they were alike.
    common, siblings = F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.count(F.when(n > 0, 1)) - 1
    spread = (F.sum(b * share) - F.sum("blocked") * common) / F.greatest(common * (1 - common), F.lit(1e-9))
    families = nodes.groupBy(*family).agg(common.alias("common"), (spread > siblings + rules.alike * F.sqrt(2 * siblings)).alias("mixed"))
    sided = nodes.join(families, family).withColumn("side", F.when(F.col("mixed"), F.when(share > F.col("common"), 1).when(n > 0, -1)).otherwise(0))
    merged = sided.groupBy(*family, "side").agg(F.sum("labelled").alias("merged_labelled"), F.sum("blocked").alias("merged_blocked"))

    # A branch that differs from those it was merged with corrects their share by its own pages.
    pooled = F.col("merged_blocked") / F.col("merged_labelled")
    differs = F.abs(share - pooled) > rules.alike * F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-9)) / n)
    counts = [F.struct(F.col("merged_labelled").alias("n"), F.col("merged_blocked").alias("b")), F.when(differs, F.struct(n.alias("n"), b.alias("b")))]
    evidence = sided.join(merged, [*family, "side"], "left").select(*node, F.array_compact(F.array(*counts)).alias("counts"))
    steps = F.flatten(F.array_sort(F.collect_list(F.struct("level", "counts")))["counts"])
    weight = F.lit(rules.prior_weight)
    purity = F.aggregate("steps", F.lit(float(whole)), lambda p, c: F.when(c["n"] > 0, (c["b"] + weight * p) / (c["n"] + weight)).otherwise(p))
    found = on_path.join(evidence, node).groupBy("host", "segments").agg(F.first("labelled").alias("labelled"), steps.alias("steps"))
    return found.select("host", "segments", "labelled", purity.alias("purity"))


def judge_urls(pages: DataFrame, url_rules: dict[str, str], rules: TemplateRules = TemplateRules()) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, template, purity``.

    ``url_rules`` maps ``host/path`` to ``allow`` or ``block``.  A page that a
    rule fits gets the rule's verdict, and labels the templates of its host;
    the others get the verdict of their template.  A url that is null, empty
    or has no ``://`` has an empty host and path, and is judged like others of
    that kind.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), url_rules)).withColumn("shape", _fixed_shape(F.col("path")))
    blocking = [r for r, verdict in url_rules.items() if verdict == "block"]
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking))
    known = template_verdicts(rows.select("host", "shape", blocked.alias("blocked")), rules)
    verdict = F.when(blocked.isNotNull(), blocked).otherwise(F.col("rejected"))
    return rows.join(known, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.when(verdict, "block").otherwise("allow").alias("verdict"), "template", "purity"
    )
