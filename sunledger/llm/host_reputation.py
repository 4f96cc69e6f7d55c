"""URL filtering by fixed rules and by empirical-Bayes host reputation, in built-in functions only.

A host's rate of bad pages has a beta prior centred on the estimate for its registered domain, whose
prior is centred on the estimate for the public suffix, and that on the whole corpus. How firmly each
level holds its children is fitted from how much they differ. A host is blocked only if even the lower
bound of its posterior is too high, so one bad page proves little and a bad domain taints new hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import double, exprs, comma_join, string_literal
from sunledger.llm.rows import unwrap_columns, wrap_columns
from sunledger.operators.skew import salted_join
from sunledger.workspace import materialize

# Common public suffixes of more than one label. Any last label is a suffix without being listed.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.br",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
# A dispersion of d is a prior worth 1 / d - 1 labelled pages. These are the least and the most, and
# that of a level with too few labels to fit it from.
DISPERSION_BOUNDS = (0.001, 0.5)
DEFAULT_DISPERSION = 0.1

_HIERARCHY_LEVELS = ("suffix", "domain", "host")
_REPUTATION_COLUMNS = (
    "domain",
    "suffix",
    "n_labelled",
    "n_bad",
    "bad_rate",
    "bad_rate_bound",
)

OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", *_REPUTATION_COLUMNS)


class UrlRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def _match_longest_rule(rules: Sequence[UrlRule]) -> str:
    """The fitting rule as a struct (name, verdict). Of equally long ones, a blocking one wins."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block")
    cases = [
        f"WHEN endswith('.' || host, {string_literal('.' + host.lower())}) AND startswith(path, {string_literal(path)})"
        f" THEN struct({string_literal(host + path)} AS name, '{verdict}' AS verdict)"
        for verdict, host, path in sorted(
            rules, key=lambda r: (len(r.host + r.path), r), reverse=True
        )
    ]
    return (
        f"CASE {' '.join(cases)} END"
        if cases
        else "CAST(NULL AS struct<name: string, verdict: string>)"
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and ``suffix``. An IP address is its own domain, under no suffix."""

    def last_labels(n: object) -> str:
        return f"substring_index(name, '.', -({n}))"

    user_port_or_dot = string_literal(r"^.*@|\.?(:[0-9]*)?$")
    address = string_literal(r"^([0-9.]+|\[.*)$")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    known = comma_join(map(string_literal, suffixes))
    cases = " ".join(
        f"WHEN {last_labels(depth)} IN ({known}) THEN {depth}" for depth in depths
    )
    named = hosts.selectExpr(
        "*", f"regexp_replace(host, {user_port_or_dot}, '') AS name"
    )
    sized = named.selectExpr(
        "*", f"CASE WHEN name RLIKE {address} THEN 0 {cases} ELSE 1 END AS depth"
    )
    domain = f"IF(depth = 0, name, {last_labels('depth + 1')}) AS domain"
    return sized.selectExpr(*hosts.columns, domain, f"{last_labels('depth')} AS suffix")


def _estimate_dispersion(nodes: DataFrame) -> float:
    """The correlation between two pages of one node given its parent's true rate, by the method of moments.

    They also agree because that rate is in ``doubt``, which is taken out. A node counts by its pages and
    not by its pairs of pages, so that a huge one does not decide alone, and only as far as it has
    labelled ``siblings`` to be compared with.
    """
    good = "(n_labelled - n_bad)"
    weight = "siblings / (siblings + n_labelled)"
    agreement = f"pow(n_bad - n_labelled * prior, 2) - n_bad * pow(1 - prior, 2) - {good} * pow(prior, 2)"
    variance = "(n_labelled - 1) * prior * (1 - prior)"
    excess = f"sum({weight} * (({agreement}) / n_labelled - doubt * {variance}))"
    ratio = f"try_divide({excess}, sum({weight} * (1 - doubt) * {variance}))"
    fitted = nodes.where("n_labelled > 1").selectExpr(ratio).first()[0]
    return (
        DEFAULT_DISPERSION
        if fitted is None
        else min(max(fitted, DISPERSION_BOUNDS[0]), DISPERSION_BOUNDS[1])
    )


def _with_lower_bound(posteriors: DataFrame, confidence: float) -> DataFrame:
    """Add the quantile of Beta(alpha, beta) by Abramowitz and Stegun, formula 26.5.22.

    The formula needs shapes of at least 1. Raising beta to that lowers the bound, which is safe; with
    alpha below 1 the density peaks at 0, and so the bound is 0.
    """
    z = NormalDist().inv_cdf(confidence)
    shift = double((z * z - 3) / 6)
    a = "1 / (2 * greatest(alpha, 1) - 1)"
    b = "1 / (2 * greatest(beta, 1) - 1)"
    h = f"(2 / ({a} + {b}))"
    w = f"{double(z)} * sqrt({h} + {shift}) / {h} - ({b} - {a}) * ({shift} + 5 / 6 - 2 / (3 * {h}))"
    bound = f"IF(alpha < 1, 0, alpha / (alpha + greatest(beta, 1) * exp(2 * ({w}))))"
    return posteriors.selectExpr(
        "*", "alpha / (alpha + beta) AS bad_rate", f"{bound} AS bad_rate_bound"
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """From pages (host, bad), with ``bad`` null where unlabelled, to one row per host.

    It holds the host's ``n_rows``, the posterior's shapes ``alpha`` and ``beta``, its mean ``bad_rate``,
    and ``bad_rate_bound``, which the true rate exceeds with probability ``confidence``. A node's prior
    leaves out its own pages, so that no page counts twice, and is the weaker the less is known of its parent.
    """
    counts = exprs(
        "count(*) AS n_rows", "count(bad) AS n_labelled", "count_if(bad) AS n_bad"
    )
    hosts = materialize(
        _with_domain_and_suffix(outcomes.groupBy("host").agg(*counts), suffixes)
    )
    n_bad, n_labelled = hosts.selectExpr(
        "zeroifnull(sum(n_bad))", "zeroifnull(sum(n_labelled))"
    ).first()
    sums = exprs(
        "count(*) AS n_rows", "sum(n_labelled) AS n_labelled", "sum(n_bad) AS n_bad"
    )
    parents = None
    for depth, level in enumerate(_HIERARCHY_LEVELS):
        above = _HIERARCHY_LEVELS[:depth]
        nodes = hosts if level == "host" else hosts.groupBy(*above, level).agg(*sums)
        if parents is None:
            corpus = (
                f"{n_bad} + 1d AS alpha",
                f"{n_labelled - n_bad} + 1d AS beta",
                f"{n_labelled}L AS n_above",
            )
            nodes = nodes.selectExpr("*", *corpus)
        else:
            shapes = parents.selectExpr(
                *above, "alpha", "beta", "n_labelled AS n_above"
            )
            nodes = salted_join(nodes, shapes, above, "inner", [level], counts=parents)
        nodes = materialize(
            nodes.selectExpr(
                "* EXCEPT (n_above)",
                "n_above - n_labelled AS siblings",
                "(alpha - n_bad) / (alpha + beta - n_labelled) AS prior",
                "1 / (alpha + beta - n_labelled + 1) AS doubt",
            )
        )
        strength = (
            f"(1 / (doubt + (1 - doubt) * {double(_estimate_dispersion(nodes))}) - 1)"
        )
        parents = nodes.withColumns(
            {
                "alpha": F.expr(f"{strength} * prior + n_bad"),
                "beta": F.expr(f"{strength} * (1 - prior) + (n_labelled - n_bad)"),
            }
        )
    return _with_lower_bound(parents, confidence)


def with_url_verdict(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add the ``COLUMNS`` to pages (page_id, url), given outcomes (page_id, bad) for some of them.

    The host follows the first ``://`` and has A-Z lower-cased; the path runs from there to ``?`` or
    ``#``. The longest fitting rule gives the ``verdict``, allow or block. Without one, a page is blocked
    if its host's rate of bad pages exceeds ``max_bad_rate`` with the given ``confidence``.

    A null URL or one without ``://`` has an empty host and path, and such pages share one reputation.
    A null outcome is no label, a page with several is bad if any is, and without any labels only the
    rules block. Of equally long rules a blocking one wins. URLs of any length are read whole, repeated
    pages count and are judged each, no pages give no rows, and columns of the added names are replaced.
    """
    address = string_literal("://([^/?#]*)([^?#]*)")
    host, path = (
        f"regexp_extract(coalesce(url, ''), {address}, {group})" for group in (1, 2)
    )
    host = f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"
    rows = wrap_columns(pages, page_id="page_id", host=host, path=path)
    outcomes = labels.groupBy("page_id").agg(F.expr("bool_or(boolean(bad)) AS bad"))
    hosts = compute_host_reputation(
        rows.select("page_id", "host").join(outcomes, "page_id", "left"),
        confidence,
        suffixes,
    )
    known = salted_join(
        rows,
        hosts.select("host", *_REPUTATION_COLUMNS),
        ["host"],
        "inner",
        ["page_id", "path"],
        hosts,
    )
    ruled = known.withColumn("fit", F.expr(_match_longest_rule(rules)))
    verdict = f"coalesce(fit.verdict, IF(bad_rate_bound > {double(max_bad_rate)}, 'block', 'allow'))"
    return unwrap_columns(
        ruled.withColumns({"rule": F.col("fit.name"), "verdict": F.expr(verdict)}),
        *OUTPUT_COLUMNS,
    )


def drop_blocked(pages: DataFrame, labels: DataFrame, **options: object) -> DataFrame:
    """The rows of ``pages`` that :func:`with_url_verdict` allows, unchanged."""
    judged = with_url_verdict(
        wrap_columns(pages, page_id="page_id", url="url"), labels, **options
    )
    return unwrap_columns(judged.where("verdict = 'allow'"))
