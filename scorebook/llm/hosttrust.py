"""Judge urls by rules and, where no rule fits, by trust and distrust that spread over links between hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

#: Share of a host's score that moves on along its links, and the largest change of a score that may be left out.
DAMPING, TOLERANCE = 0.6, 1e-6

#: Steps between two looks at how far the scores have come.
_STRIDE = 4

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; a null url, or one without ``://``, has both empty."""
    part = lambda k: F.coalesce(F.regexp_extract("url", _PARTS, k), F.lit(""))
    return pages.withColumns({"host": _lower(part(1)), "path": part(2)})


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their share of the source's links: ``source``, ``target``, ``share``.

    They come from absolute links in the html; a subdomain and its parent
    domain, if both have pages, count as linking to each other once.
    """
    found = (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))
             .groupBy("host", "target").agg(F.count("*").alias("n")).select("host", _lower(F.col("target")).alias("target"), "n"))
    hosts = pages.select("host").distinct()
    parents = (hosts.withColumn("target", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1))
               .join(hosts.withColumnRenamed("host", "target"), "target").select("host", "target", F.lit(1).alias("n")))
    back = parents.select(F.col("target").alias("host"), F.col("host").alias("target"), "n")
    links = (found.unionByName(parents).unionByName(back).where("host != target and host != '' and target != ''")
             .groupBy("host", "target").agg(F.sum("n").alias("n")))
    total = links.groupBy("host").agg(F.sum("n").alias("total"))
    return links.join(total, "host").select(F.col("host").alias("source"), "target", (F.col("n") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of ``trust`` along the links and of ``distrust`` against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, each up to 1. Steps go
    on until no host is newly reached and what still moves is below TOLERANCE
    of the seeds. Each step is one join with the links and one sum per host; a
    host that everyone links to is summed before the shuffle.
    """
    against = links.groupBy("target").agg(F.sum("share").alias("total")).join(links, "target")
    edges = (links.select("source", "target", "share", F.lit(0.0).alias("back"))
             .unionByName(against.select(F.col("target").alias("source"), F.col("source").alias("target"), F.lit(0.0).alias("share"),
                                         (F.col("share") / F.col("total")).alias("back"))).checkpoint())
    base = seeds.select("host", (F.col("trust") * (1 - DAMPING)).alias("trust"), (F.col("distrust") * (1 - DAMPING)).alias("distrust"))
    scores, steps, reached = base, 0, None
    while True:
        for _ in range(_STRIDE):
            moved = (scores.withColumnRenamed("host", "source").join(edges, "source")
                     .select(F.col("target").alias("host"), (F.col("trust") * F.col("share") * DAMPING).alias("trust"),
                             (F.col("distrust") * F.col("back") * DAMPING).alias("distrust")))
            scores = base.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores, steps = scores.checkpoint(), steps + _STRIDE
        # Hosts once reached stay so: equal numbers are equal hosts.
        before, reached = reached, scores.agg(F.count_if(F.col("trust") > 0), F.count_if(F.col("distrust") > 0)).first()
        if reached == before and DAMPING ** steps < TOLERANCE:
            return scores


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url`` and ``html``; the html goes.

    The longest rule that fits decides. Other urls get the verdict of their
    host: the shares of its pages that rules allow and block are its seeds of
    trust and distrust, and it is blocked if more distrust than trust reaches
    it. A host that neither reaches is allowed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    placed = with_host(pages)
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    first = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in ordered], F.lit(None).cast("string"))
    ruled = placed.withColumns({"rule": first(lambda r: r.host + r.path), "_ruled": first(lambda r: r.verdict)})
    share = lambda verdict: F.avg(F.when(F.col("_ruled") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).checkpoint()
    judged = spread(seeds, host_links(placed)).select("host", (F.col("distrust") > F.col("trust")).alias("_distrusted"))
    verdict = F.coalesce("_ruled", F.when(F.col("_distrusted"), "block").otherwise("allow"))
    return ruled.drop("html").join(judged, "host", "left").withColumn("verdict", verdict).drop("_ruled", "_distrusted")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
