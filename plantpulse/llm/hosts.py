"""URL filter: hand-written rules first, then trust and distrust spread over links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import lower_ascii, stored
from plantpulse.sources.tables import read_table

# (verdict, host, path): fits the host and its subdomains where the path starts so.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
ROUNDS = 12
ROUNDS_PER_WRITE = 4
# The distrust of a host with half of its links to blocked hosts: what an unknown host is forgiven.
FORGIVEN = DAMPING * (1 - DAMPING) / 2


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct (length, rule, verdict); null when none does."""
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in rules
    ]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links (source, target, weight) between the hosts of ``pages`` (host, html).

    A link counts once per page. A host is also tied to its parent domain, both
    ways and with the weight of one link, as the two have one owner. That holds only
    for parents with pages of their own, not for suffixes that many owners share.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower_ascii))
    links = (
        pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .where("source != '' and source != target")
        .groupBy("source", "target")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    parent = F.regexp_extract("host", r"^[^.]*\.(.*)$", 1)
    owned = pages.where("host like '%.%.%'").select("host", parent.alias("parent")).distinct()
    owned = owned.join(pages.select(F.col("host").alias("parent")).distinct(), "parent", "left_semi")
    return links.unionByName(
        owned.select(F.inline(F.array(
            F.struct(F.col("host").alias("source"), F.col("parent").alias("target"), F.lit(1.0).alias("weight")),
            F.struct(F.col("parent").alias("source"), F.col("host").alias("target"), F.lit(1.0).alias("weight")),
        )))
    )


def spread_trust(
    links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS
) -> DataFrame:
    """Personalised PageRank of every host: trust along links, distrust against them.

    ``seeds`` has host, trusted and blocked, the weights with which a walk
    restarts there. Returns host, trust and distrust. Trust starts at trusted
    hosts and is shared out over their links. Distrust starts at blocked hosts and
    moves back to those who link to them, by the share of the linker's own links
    that lead there. Scores are not scaled to the number of seeds, so unrelated hosts
    don't change them. With no seeds or no links, scores stay where they start.
    """
    start = stored(
        seeds.select("host", F.col("trusted").cast("double").alias("trust"), F.col("blocked").cast("double").alias("distrust")), "trust_seeds"
    )
    links = stored(links.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "host_links")
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    share, none = F.col("weight") / F.col("out"), F.lit(0.0)

    def step(host: str, following: str, give: Column, blame: Column) -> Column:
        return F.struct(F.col(host).alias("host"), F.col(following).alias("next"), give.alias("give"), blame.alias("blame"))

    both = F.array(step("source", "target", share, none), step("target", "source", none, share))
    steps = stored(links.join(out, "source").select(F.inline(both)), "trust_steps")
    scores = start
    for number in range(1, rounds + 1):
        moved = scores.join(steps, "host").select(
            F.col("next").alias("host"),
            (damping * F.col("trust") * F.col("give")).alias("trust"),
            (damping * F.col("distrust") * F.col("blame")).alias("distrust"),
        )
        again = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
        scores = moved.unionByName(again).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if number % ROUNDS_PER_WRITE == 0:
            scores = stored(scores, "trust_scores")
    return scores


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, limit: float = 0.5) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict and distrust_share. A rule's verdict stands. Other pages are blocked
    where distrust makes up more than ``limit`` of their host's trust, distrust and
    FORGIVEN: with no trust, when over half of its links lead to blocked hosts. Hosts that the rules mostly block are the blocked seeds; other
    hosts with allowed pages are the trusted ones. A url that is null or has no
    ``://`` has empty host and path and is allowed, as are hosts that neither
    score reaches. Repeated rows are judged alike.
    """
    judged = pages.select(
        "page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    blocked, allowed = F.count_if(F.col("fit.verdict") == "block"), F.count_if(F.col("fit.verdict") == "allow")
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.when((allowed > 0) & (allowed >= blocked), 1.0).otherwise(0.0).alias("trusted"),
        F.when(2 * blocked > F.count("*"), 1.0).otherwise(0.0).alias("blocked"),
    )
    scores = spread_trust(host_links(judged), seeds)
    share = F.col("distrust") / (F.col("trust") + F.col("distrust") + FORGIVEN)
    shares = stored(scores.select("host", share.alias("distrust_share")), "host_shares")
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("distrust_share") > limit, "block").otherwise("allow"))
    return judged.drop("html").join(shares, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "distrust_share"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    return judge_pages(read_table(spark, folder, "pages"))
