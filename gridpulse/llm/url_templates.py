"""URL filter: rules first, then a tree of path templates learnt from ruled pages.

A page whose host and path fit a rule gets the longest rule's verdict. The others are
judged by their site's path templates. Per host, the segments of all paths form a tree;
where a node has many rare children, they are one variable segment ``*``. A branch whose
blocked share doesn't differ significantly from that of the same path on all hosts is
merged with it, so that what rules say about a path reaches hosts without rules. A template
is rejected if its blocked share among ruled pages, smoothed towards that of its path on
all hosts and then of the whole table, is high enough.

A null url, or one without ``://``, has an empty host and path and is allowed unless a
rule fits. Repeated urls get the same verdict. All pages shape the trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import written


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """``depth``: segments told apart; deeper ones count as one more variable segment."""

    depth: int = 4
    min_children: int = 10
    max_child_share: float = 0.2
    prior_pages: float = 10.0
    z_limit: float = 1.96
    reject_share: float = 0.75


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to ``page_id, url``."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (
        pages.select("page_id", "url")
        .withColumn("rest", rest)
        .select(
            "page_id",
            F.translate(
                F.regexp_extract("rest", r"\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
            ).alias("host"),
            F.regexp_extract("rest", r"\A[^/?#]*([^?#]*)", 1).alias("path"),
        )
    )


def longest_rule(rules: list[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host) - len(r.path), r.host, r.path))

    def fits(rule: UrlRule) -> Column:
        host = F.col("host")
        return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)

    pick = [F.when(fits(r), F.struct(F.lit(r.name).alias("n"), F.lit(r.verdict).alias("v"))) for r in ordered]
    found = F.coalesce(*pick) if pick else F.lit(None).cast("struct<n:string,v:string>")
    return found["n"], found["v"]


def path_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """A row for each host and distinct path head: pages, blocked and ruled counts, template.

    Levels are generalised from the top, so a variable segment's children are pooled
    before they are judged themselves.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    head = [F.coalesce(F.get(segments, F.lit(i)), F.lit("")).alias(f"s{i}") for i in range(settings.depth)]
    rest = (F.size(segments) > settings.depth).alias("deeper")
    keys = ["host", *(f"s{i}" for i in range(settings.depth)), "deeper"]
    nodes = urls.select("host", *head, rest, "blocked").groupBy(keys).agg(
        F.count("*").alias("pages"),
        F.count("blocked").alias("ruled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad"),
    )
    for level in range(settings.depth):
        nodes = written(nodes, "path-nodes")  # read three times below, so the plan would triple a level
        parent = ["host", *(f"t{i}" for i in range(level))]
        children = nodes.groupBy(*parent, f"s{level}").agg(F.sum("pages").alias("n"))
        shape = children.groupBy(parent).agg(F.count("*").alias("n_children"), F.sum("n").alias("n_parent"))
        child = nodes.join(children, [*parent, f"s{level}"]).join(shape, parent)
        rare = F.col("n") <= settings.max_child_share * F.col("n_parent")
        variable = (F.col("n_children") >= settings.min_children) & rare & (F.col(f"s{level}") != "")
        nodes = child.withColumn(f"t{level}", F.when(variable, "*").otherwise(F.col(f"s{level}"))).drop(
            "n", "n_children", "n_parent"
        )
    return written(nodes, "path-nodes")


def path_shares(templates: DataFrame, settings: TemplateSettings) -> DataFrame:
    """``expected``: the blocked share of each path template on all hosts together.

    From the whole table down the path, each branch is smoothed towards the one above it,
    so a template without ruled pages has the share of its nearest branch with some.
    """
    keys = [*(f"t{i}" for i in range(settings.depth)), "deeper"]
    counts = [F.sum(c).alias(c) for c in ("ruled", "bad")]
    paths = written(templates.groupBy(keys).agg(*counts), "path-shares")
    share = F.coalesce(F.sum("bad") / F.sum("ruled"), F.lit(0.0))
    above = paths.agg(share.alias("expected"))
    for level in range(1, len(keys) + 1):
        branches = paths.groupBy(keys[:level]).agg(*counts)
        joined = branches.join(above, keys[: level - 1]) if level > 1 else branches.join(F.broadcast(above))
        above = joined.select(*keys[:level], smoothed("expected", settings).alias("expected"))
    return above


def smoothed(towards: str, settings: TemplateSettings) -> Column:
    """The blocked share of ``ruled`` pages, with ``prior_pages`` more of the share ``towards``."""
    prior = F.lit(settings.prior_pages)
    return (F.col("bad") + prior * F.col(towards)) / (F.col("ruled") + prior)


def template_verdicts(nodes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """The path heads of ``path_templates`` with the verdict of their template."""
    keys = [*(f"t{i}" for i in range(settings.depth)), "deeper"]
    counts = [F.sum(c).alias(c) for c in ("ruled", "bad")]
    templates = written(nodes.groupBy("host", *keys).agg(*counts), "host-templates")
    scored = templates.join(path_shares(templates, settings), keys)

    # A host's branch that can't be told from the same path on all hosts is merged with it.
    expected, ruled = F.col("expected"), F.greatest("ruled", F.lit(1))
    spread = F.sqrt(expected * (1 - expected) / ruled)
    own = (F.col("ruled") > 0) & (F.abs(F.col("bad") / ruled - expected) > settings.z_limit * spread)
    purity = F.when(own, smoothed("expected", settings)).otherwise(expected)
    return nodes.join(scored.select("host", *keys, purity.alias("purity")), ["host", *keys]).withColumn(
        "rejected", F.col("purity") >= settings.reject_share
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of each page.

    ``rule`` is null where no rule fits; then the template decides. ``template`` and
    ``purity`` are those of the page's path template, whatever decides.
    """
    name, verdict = longest_rule(rules)
    urls = split_url(pages).withColumn("rule", name).withColumn("ruled", verdict)
    urls = urls.withColumn("blocked", F.col("ruled") == "block")
    nodes = path_templates(urls, settings)
    names = [f"t{i}" for i in range(settings.depth)]
    judged = template_verdicts(nodes, settings).select(
        "host",
        *(f"s{i}" for i in range(settings.depth)),
        "deeper",
        F.concat(F.lit("/"), F.rtrim(F.concat_ws("/", *names), F.lit("/"))).alias("template"),
        "purity",
        "rejected",
    )
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    keyed = urls.withColumn("deeper", F.size(segments) > settings.depth)
    keyed = reduce(
        lambda df, i: df.withColumn(f"s{i}", F.coalesce(F.get(segments, F.lit(i)), F.lit(""))), range(settings.depth), keyed
    )
    joined = keyed.join(judged, ["host", *(f"s{i}" for i in range(settings.depth)), "deeper"], "left")
    method = F.when(F.col("rejected"), "block").otherwise("allow")
    return joined.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "template", "purity"
    )
