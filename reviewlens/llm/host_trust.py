"""URL filters: hand-kept rules first, then trust and distrust spread over links between hosts.

Trust is a personalised PageRank that starts at hosts with allowed pages and follows links forward.
Distrust starts at hosts with blocked pages and follows links backward, to those that link there.
Each is compared with a PageRank that starts at all hosts, in DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
TOLERANCE = 1e-3
BLOCK_SHARE = 0.5
MAX_SENT_HOSTS = 200_000
SALTS = 32


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z made small) and path of a URL; both empty for null or without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of name and verdict; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in ordered]
    named = [F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")) for r in ordered]
    return F.coalesce(*[F.when(f, n) for f, n in zip(fits, named)]) if rules else F.lit(None).cast("struct<name:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target, links), from addresses in `html` that name a host, with or without a scheme."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>]+)"""), F.lit(1))
    found = pages.select(url_parts(F.col("url"))[0].alias("source"), F.explode(targets).alias("link"))
    full = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    found = found.select("source", url_parts(full)[0].alias("target"))
    return found.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def join_hosts(rows: DataFrame, hosts: DataFrame, on: list[str], n_hosts: int, how: str = "inner") -> DataFrame:
    """Join one row per host to `rows`, without gathering a large host's rows in one task.

    Up to a checked number, hosts go to all tasks. Beyond it the rows of each host are spread over
    several keys, and each of these gets a copy of the host.
    """
    if n_hosts <= MAX_SENT_HOSTS:
        return rows.join(F.broadcast(hosts), on, how)
    copies = hosts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    others = [F.col(c) for c in rows.columns if c not in on]
    return rows.withColumn("salt", F.pmod(F.xxhash64(*others), F.lit(SALTS)).cast("int")).join(copies, [*on, "salt"], how).drop("salt")


def rank_shares(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """For every linked host (host, trust_share, distrust_share): how much of the rank that reaches it began at seeds.

    `seeds` has host, trust, distrust (each from 0 to 1) and settled, which says that rules decide
    the whole host. A host passes its rank on in equal parts per link: trust to the hosts it links
    to, distrust to the hosts that link to it. A second rank starts with 1 at every host and moves
    alike; the shares are the first rank over the second, both without what starts at the host
    itself. Links that lead to settled hosts are left out. Steps end when the sum of all ranks
    grows by less than `tolerance` per host.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links")
    settled = seeds.where("settled").select(F.col("host").alias("to"))
    open_ended = forward.unionByName(backward).join(settled, "to", "left_anti").checkpoint()
    hosts = open_ended.select("kind", F.explode(F.array("host", "to")).alias("host")).distinct()
    own = F.when(F.col("kind") == "trust", F.col("trust")).otherwise(F.col("distrust"))
    start = hosts.join(seeds, "host", "left").select("kind", "host", F.coalesce(own, F.lit(0.0)).alias("own"), *[F.lit(0.0).alias(c) for c in ("seeded", "rank")]).checkpoint()
    n_hosts = start.count()
    sent = open_ended.groupBy("kind", "host").agg(F.sum("links").alias("sent"))
    edges = join_hosts(open_ended, sent, ["kind", "host"], n_hosts).select("kind", "host", "to", (damping * F.col("links") / F.col("sent")).alias("part")).checkpoint()
    now, total, grown = start, 0.0, float(n_hosts)
    while grown > tolerance * n_hosts:
        moved = join_hosts(edges, now, ["kind", "host"], n_hosts).select(
            "kind",
            F.col("to").alias("host"),
            F.lit(0.0).alias("own"),
            (F.col("part") * (F.col("own") + F.col("seeded"))).alias("seeded"),
            (F.col("part") * (1 + F.col("rank"))).alias("rank"),
        )
        now = moved.unionByName(start).groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ("own", "seeded", "rank")]).checkpoint()
        reached = now.agg(F.sum("rank")).first()[0]
        total, grown = reached, reached - total
    shares = [F.coalesce(F.max(F.when((F.col("kind") == k) & (F.col("rank") > 0), F.col("seeded") / F.col("rank"))), F.lit(0.0)).alias(f"{k}_share") for k in ("trust", "distrust")]
    return now.groupBy("host").agg(*shares)


def host_seeds(placed: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Seeds of all linked hosts. A rule for all paths settles a host, whether or not it was crawled.

    Other hosts have the shares of their pages that rules allow and block.
    """
    verdict = F.col("found.verdict")
    shares = [F.avg((F.coalesce(verdict, F.lit("")) == v).cast("double")).alias(k) for k, v in (("trust", "allow"), ("distrust", "block"))]
    linked = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    rule = matching_rule(rules, F.col("host"), F.lit("/"))["verdict"]
    known = linked.join(placed.groupBy("host").agg(*shares), "host", "left").withColumn("rule", rule)
    whole = {k: (F.col("rule") == v).cast("double") for k, v in (("trust", "allow"), ("distrust", "block"))}
    return known.select("host", *[F.coalesce(whole[k], F.col(k), F.lit(0.0)).alias(k) for k in whole], F.col("rule").isNotNull().alias("settled"))


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None, block_share: float = BLOCK_SHARE) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and the host's trust and distrust shares.

    The longest fitting rule decides. Pages without one are blocked if at least `block_share` of the
    rank that reaches their host backward over links began at blocked hosts, and if that is more
    than the share that reaches it forward from trusted ones. Rules for some paths of a host say
    nothing of its other paths. Hosts without links to or from others, an empty host among them,
    are allowed. Shares don't depend on how many pages of a host were crawled. Repeated pages each
    get the same verdict. `links` (source, target, links) replaces the links found in the pages'
    own HTML; null or empty HTML has none.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    placed = placed.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    links = (host_links(pages) if links is None else links).checkpoint()
    shares = rank_shares(host_seeds(placed, links, rules).checkpoint(), links).checkpoint()
    judged = join_hosts(placed, shares, ["host"], shares.count(), "left")
    distrusted = (F.col("distrust_share") >= block_share) & (F.col("distrust_share") > F.col("trust_share"))
    by_host = F.when(distrusted, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "trust_share", "distrust_share")
