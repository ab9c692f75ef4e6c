"""URL filtering with explicit rules and with TrustRank and Anti-TrustRank scores over the host link graph.

Trust propagates from trusted seeds to the hosts they link to (Gyöngyi, Garcia-Molina and Pedersen 2004).
Distrust propagates from blocked seeds back to the hosts that link to them (Krishnan and Raj 2006).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from flightlake.llm.rows import unwrap_rows, wrap_rows
from flightlake.operators.sizing import estimate_size, union_all
from flightlake.scratch import checkpoint, stage, work_folder

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'<>\s]++)"""
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path that follows `url_host`, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` hosts from the anchors in ``html``, skipping same-host relative links."""
    targets = array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN), 1))
    links = pages.select(
        url_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links.withColumn("target", _lower_ascii(col("target")))


def compute_host_reputation(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores and ``trusted`` and ``blocked`` flags per linked or seed ``host``.

    Both scores are personalised PageRanks over the distinct links between different hosts, with edges reversed
    for distrust. Each seed contributes one unit of rank, and dangling nodes return their rank to the seeds. A
    host in both seed tables is blocked. Iteration stops when neither score changes by more than ``tolerance``
    of its total; damping guarantees convergence. Each iteration is one join and one sum, which partially
    aggregates a hub's links before the shuffle.
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError("damping must lie in [0, 1), and tolerance be at least 1e-12.")
    with work_folder(links.sparkSession) as work_dir:
        edges = (
            links.select("source", "target")
            .filter("source != target AND source != '' AND target != ''")
            .distinct()
        )
        bidirectional_expr = "stack(2, source, target, true, target, source, false) AS (host, other, forward)"
        bidirectional_edges = stage(edges.selectExpr(bidirectional_expr), work_dir)
        seeds = trusted.selectExpr("host", "true AS trusted"), blocked.selectExpr(
            "host", "true AS blocked"
        )
        host_aggs = [
            expr("count(trusted) > 0 AND count(blocked) = 0 AS trusted"),
            expr("count(blocked) > 0 AS blocked"),
            expr("count_if(forward) AS links_out"),
            expr("count_if(NOT forward) AS links_in"),
        ]
        hosts = (
            union_all([bidirectional_edges, *seeds])
            .filter("host != ''")
            .groupBy("host")
            .agg(*host_aggs)
        )
        static_columns = hosts.columns[1:]
        initial_scores = [
            "double(trusted) AS trust",
            "double(blocked) AS distrust",
            "0d AS old_trust",
            "0d AS old_distrust",
        ]
        state = stage(hosts.selectExpr("*", *initial_scores), work_dir)
        while True:
            delta, trust_teleport, distrust_teleport = state.selectExpr(
                """greatest(try_divide(sum(abs(trust - old_trust)), count_if(trusted)),
                            try_divide(sum(abs(distrust - old_distrust)), count_if(blocked)), 0d)""",
                f"nvl(1 - {damping} * try_divide(sum(if(links_out > 0, trust, 0)), count_if(trusted)), 0d)",
                f"nvl(1 - {damping} * try_divide(sum(if(links_in > 0, distrust, 0)), count_if(blocked)), 0d)",
            ).first()
            if delta <= tolerance:
                return checkpoint(
                    state.select("host", "trust", "distrust", "trusted", "blocked")
                )
            contributions = bidirectional_edges.join(state, "host").selectExpr(
                "other AS host",
                "if(forward, trust / links_out, 0d) AS trust_in",
                "if(forward, 0d, distrust / links_in) AS distrust_in",
            )
            score_aggs = [
                expr(
                    f"{damping} * nvl(sum(trust_in), 0) + if(max(trusted), {trust_teleport}d, 0) AS trust"
                ),
                expr(
                    f"{damping} * nvl(sum(distrust_in), 0) + if(max(blocked), {distrust_teleport}d, 0) AS distrust"
                ),
                F.max("trust").alias("old_trust"),
                F.max("distrust").alias("old_distrust"),
            ]
            by_host = union_all([state, contributions]).groupBy("host")
            state = stage(
                by_host.agg(
                    *(F.max(name).alias(name) for name in static_columns), *score_aggs
                ),
                work_dir,
            )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_distrust: float = 0.05,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule sets the verdict, with ties broken by rule order. If none matches, a host is blocked
    if it is a blocked seed, or if it is not a trusted seed and its distrust is at least ``min_distrust`` and
    exceeds its trust. ``reputation`` comes from `compute_host_reputation`.

    A null or empty URL, or one without ``://``, has an empty host and path. Like any unknown host it scores
    0 and is allowed. Long URLs are not truncated. Duplicate rows get the same verdict, results replace
    columns of the same name, and empty input produces empty output.
    """
    host = col("host")
    path = col("path")
    null_string = lit(None).cast("string")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    is_distrusted = expr("NOT trusted AND distrust > trust") & (
        col("distrust") >= min_distrust
    )
    reputation_verdict = when(col("blocked") | is_distrusted, BLOCK).otherwise(ALLOW)
    parsed = wrap_rows(pages, host=url_host(col("url")), path=url_path(col("url")))
    return unwrap_rows(
        parsed.join(estimate_size(reputation).join_side(), "host", "left"),
        "host",
        "path",
        rule=coalesce(
            *(when(rule.fits(host, path), rule.name) for rule in sorted_rules),
            null_string,
        ),
        verdict=coalesce(
            *(when(rule.fits(host, path), rule.verdict) for rule in sorted_rules),
            reputation_verdict,
        ),
        trust=coalesce("trust", lit(0.0)),
        distrust=coalesce("distrust", lit(0.0)),
    )
