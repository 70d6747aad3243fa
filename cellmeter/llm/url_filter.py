"""URL filtering by explicit rules and empirical-Bayes host reputation.

Most hosts have few or no labelled pages, so each host's bad-page rate is shrunk towards that of
its registered domain, the domain's towards its suffix, and the suffix's towards the global rate.
The shrinkage strength is estimated from the data at each level. Pages on a host are correlated, so
even a host with millions of pages contributes an effective sample size of about ten to its domain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    length,
    lit,
    regexp_replace,
    sqrt,
    try_divide,
    when,
)

from cellmeter.llm import web
from cellmeter.llm.lookup import salted_join
from cellmeter.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Minimum, maximum and default intraclass correlation between pages in the same group.
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5
_USUAL_CORRELATION = 0.1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    credibility: float = 0.95,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url`` and the label ``bad``).

    The longest matching rule applies; ties prefer the longer host, then block rules. If no rule
    matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` with posterior
    probability ``credibility``. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and
    the host's ``bad_rate`` with its lower bound ``bad_rate_bound``.

    A null label means the page is unlabelled. URLs that are null or lack ``://`` are grouped under
    the empty host. With no labels, only rules can block a page. Duplicate rows are all counted and
    returned, other columns are ignored, and empty input returns no rows.
    """
    url = col("url").cast("string")
    parsed_pages = materialize(
        pages.select(
            col("page_id").cast("long"),
            web.extract_host(url).alias("host"),
            web.extract_path(url).alias("path"),
            col("bad").cast("boolean"),
        )
    )
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    decision = coalesce(*rule_matches, array(lit(None), reputation_verdict))
    reputations = compute_host_reputation(parsed_pages, credibility)
    return salted_join(parsed_pages, reputations, "host", spread_by="page_id").select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def compute_host_reputation(pages: DataFrame, credibility: float = 0.95) -> DataFrame:
    """Return each host's posterior mean ``bad_rate`` and its lower bound, from the ``bad`` label."""
    if not 0.5 <= credibility < 1:
        raise ValueError(
            f"credibility must be at least 0.5 and below 1, got {credibility}"
        )
    host = col("host")
    hosts = materialize(
        pages.groupBy("host")
        .agg(count_if("bad").alias("bad"), count_if(~col("bad")).alias("good"))
        .withColumns(
            {
                "domain": web.extract_registered_domain(host),
                "suffix": web.extract_public_suffix(host),
            }
        )
    )
    effective_counts = [
        F.sum(col(name) * _correlation_discount()).alias(name)
        for name in ("bad", "good")
    ]
    domains = hosts.groupBy("suffix", "domain").agg(*effective_counts)
    suffixes = domains.groupBy("suffix").agg(*effective_counts)
    bad, good = suffixes.agg(*effective_counts).first()
    global_posterior = {"alpha": lit(1.0 + (bad or 0)), "beta": lit(1.0 + (good or 0))}
    posteriors = _update_group_posterior(suffixes.withColumns(global_posterior))
    posteriors = _update_group_posterior(domains.join(posteriors, "suffix"))
    posteriors = _update_group_posterior(hosts.join(posteriors, ["suffix", "domain"]))
    alpha, beta = col("alpha"), col("beta")
    return posteriors.select(
        "host",
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, credibility).alias("bad_rate_bound"),
    )


def _update_group_posterior(groups: DataFrame) -> DataFrame:
    """Replace the parent's posterior ``alpha`` and ``beta`` with each group's own posterior.

    The prior is the parent's posterior excluding the group's own pages, to avoid double counting.
    It is widened by the intraclass correlation at this level, which is estimated by the method of
    moments from all pairs of pages within a group.
    """
    groups = materialize(groups)
    bad = col("bad").cast("double")
    good = col("good")
    discount = _correlation_discount()
    parent_strength = col("alpha") + col("beta") - discount * (bad + good)
    mean = (col("alpha") - discount * bad) / parent_strength
    uncertainty = 1 / (parent_strength + 1)

    cross_products = (
        (bad * (1 - mean) - good * mean) ** 2 - bad * (1 - mean) ** 2 - good * mean**2
    )
    max_covariance = (bad + good) * (bad + good - 1) * mean * (1 - mean)
    excess_covariance = cross_products - max_covariance * uncertainty
    scale = max_covariance * (1 - uncertainty)
    estimate = try_divide(
        F.sum(discount**2 * excess_covariance), F.sum(discount**2 * scale)
    )
    correlation = groups.agg(coalesce(estimate, lit(_USUAL_CORRELATION))).first()[0]
    correlation = min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION)

    prior_strength = 1 / (uncertainty + (1 - uncertainty) * correlation) - 1
    posterior = {
        "alpha": prior_strength * mean + bad,
        "beta": prior_strength * (1 - mean) + good,
    }
    return groups.withColumns(posterior).drop("bad", "good")


def _correlation_discount() -> Column:
    """Return each page's weight at the parent level, discounted for within-group correlation."""
    return 1 / (1 + (col("bad") + col("good") - 1) * _USUAL_CORRELATION)


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """Return the value that a beta-distributed variable exceeds with probability ``credibility``.

    Uses Paulson's cube-root approximation, and underestimates for shape parameters below 1.
    """
    z = NormalDist().inv_cdf(credibility)
    beta = greatest(beta, lit(1.0))
    c, d = 1 / (9 * alpha), 1 / (9 * beta)
    numerator = (1 - c) ** 2 - z * z * c
    root = numerator / ((1 - c) * (1 - d) + z * sqrt(numerator * d + (1 - d) ** 2 * c))
    odds = alpha / beta * root**3
    return when((alpha >= 1) & (numerator > 0), odds / (1 + odds)).otherwise(0.0)


def junk_label(html: Column, max_symbol_ratio: float = 0.15) -> Column:
    """Flag symbol-heavy pages as a heuristic label for unreviewed crawls.

    True if more than ``max_symbol_ratio`` of the visible characters are not letters, digits or
    common punctuation. Null for a page with no visible characters.
    """
    visible_chars = regexp_replace(web.extract_visible_text(html), r"\s+", "")
    symbols = regexp_replace(visible_chars, r"""[\p{L}\p{M}\p{N}.,;:'"()-]+""", "")
    return try_divide(length(symbols), length(visible_chars)) > max_symbol_ratio
