"""A URL filter in built-in functions only: explicit rules first, and gradient-boosted trees where none fits.

The trees see only how a URL is written: lengths, depth, digits, entropy, parameters, and how the labelled URLs
with the same suffixes were judged. So they carry over to hosts that no list has yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    create_map,
    endswith,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    startswith,
    when,
)

from feedwright.llm.boosting import BoostedTrees, train_boosted_trees
from feedwright.llm.columns import (
    ascii_lower,
    nested_literal,
    let_bind,
    unique_column_name,
    text_or_empty,
)
from feedwright.operators.joins import join_dimension
from feedwright.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# The suffixes that statistics are kept for, each with the part of the URL that it is taken from.
# With fewer than MIN_SUFFIX_URLS, a statistic would give away a URL's own label.
SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.([^.]{1,63})\z"),
    "domain": ("host", r"(?:\A|\.)([^.]{1,63}\.[^.]{1,63})\z"),
    "extension": ("path", r"\.([^./]{1,8})\z"),
}
MIN_SUFFIX_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a lower-case host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is '{ALLOW}' or '{BLOCK}', got {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlFilter:
    """The trees, and for each ``kind`` of ``suffix`` its number of labelled URLs and the share that was blocked."""

    trees: BoostedTrees
    suffixes: DataFrame

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), url: str = "url"
    ) -> DataFrame:
        """Add ``host``, ``path``, the fitting ``rule``, the trees' ``block_score`` and the ``verdict``, in one scan.

        The longest fitting rule decides, and of equally long ones a blocking one. Where none fits, a score above one
        half blocks. A null URL, or one without '://', has an empty host and path and is left to the trees.
        """
        described, features = _with_features(pages, url, self.suffixes)
        host, path = extract_host_and_path(text_or_empty(url))
        chosen = unique_column_name(described, "chosen")
        score = self.trees.probability(array(*features))
        scored = described.withColumns(
            {"host": host, "path": path, "block_score": score}
        )
        matched = scored.withColumn(
            chosen, _find_matching_rule(rules, col("host"), col("path"))
        )
        by_trees = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
        verdict = coalesce(f"{chosen}.verdict", by_trees)
        decided = {
            "rule": concat(f"{chosen}.host", f"{chosen}.path"),
            "verdict": verdict,
        }
        return matched.withColumns(decided).drop(chosen, *features)


def train_url_filter(
    labelled: DataFrame, url: str = "url", label: str = "blocked", **options: float
) -> UrlFilter:
    """Learn from all URLs whose boolean label is not null; ``options`` are those of :func:`train_boosted_trees`."""
    offered = labelled.select(
        text_or_empty(url).alias("url"), col(label).cast("boolean").alias("blocked")
    )
    examples = materialize(offered.dropna(), "urls")
    by_kind = create_map(
        *(
            column
            for kind in SUFFIX_PATTERNS
            for column in (lit(kind), _extract_suffix(kind, col("url")))
        )
    )
    statistics = (
        examples.select(explode(by_kind).alias("kind", "suffix"), "blocked")
        .groupBy("kind", "suffix")
        .agg(
            F.count("*").alias("urls"),
            avg(col("blocked").cast("int")).alias("block_share"),
        )
    )
    suffixes = materialize(
        statistics.filter(col("urls") >= MIN_SUFFIX_URLS), "url-suffixes"
    )
    described, features = _with_features(examples, "url", suffixes)
    table = materialize(described.drop("url"), "url-features")
    return UrlFilter(
        train_boosted_trees(table, features, "blocked", **options), suffixes
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first '://' up to '/', '?' or '#', with A-Z in lower case, and the rest up to '?' or '#'."""
    parts = r"://([^/?#]*)([^?#]*)"
    return ascii_lower(regexp_extract(url, parts, 1)), regexp_extract(url, parts, 2)


def extract_lexical_features(url: Column) -> dict[str, Column]:
    host, path = extract_host_and_path(url)
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count(part: Column, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count(host, r"[^.]+"),
        "path_depth": count(path, r"[^/]+"),
        "host_hyphens": count(host, "-"),
        "digit_ratio": count(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count(host, "[0-9]") / greatest(length(host), lit(1)),
        "entropy": let_bind(url, _entropy),
        "host_entropy": let_bind(host, _entropy),
        "parameters": count(query, r"[^&;]+"),
    }


def _entropy(text: Column) -> Column:
    """Of the characters, in bits."""

    def add(total: Column, character: Column) -> Column:
        share = 1 - length(replace(text, character)) / length(text)
        return total - let_bind(share, lambda value: value * log2(value))

    return aggregate(array_remove(array_distinct(split(text, "")), ""), lit(0.0), add)


def _extract_suffix(kind: str, url: Column) -> Column:
    part, pattern = SUFFIX_PATTERNS[kind]
    return regexp_extract(
        dict(zip(("host", "path"), extract_host_and_path(url)))[part], pattern, 1
    )


def _with_features(
    rows: DataFrame, url: str, suffixes: DataFrame
) -> tuple[DataFrame, list[str]]:
    """The rows with their features as doubles, and the names that those got. A rare suffix has null statistics."""
    address = text_or_empty(url)
    lexical = {
        unique_column_name(rows, name): value.cast("double")
        for name, value in extract_lexical_features(address).items()
    }
    described = rows.withColumns(lexical)
    names = list(lexical)
    for kind in SUFFIX_PATTERNS:
        key, *figures = (
            unique_column_name(rows, f"{kind}_{name}")
            for name in ("suffix", "urls", "block_share")
        )
        known = suffixes.filter(col("kind") == kind).selectExpr(
            "suffix", "double(urls)", "block_share"
        )
        keyed = described.withColumn(key, _extract_suffix(kind, address))
        described = join_dimension(keyed, known.toDF(key, *figures), key, "left").drop(
            key
        )
        names += figures
    return described, names


def _find_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    schema = "array<struct<verdict: string, host: string, path: string>>"
    table = nested_literal([asdict(rule) for rule in ordered], schema)

    def fits(rule: Column) -> Column:
        dotted = concat(lit("."), rule["host"])
        return ((host == rule["host"]) | endswith(host, dotted)) & startswith(
            path, rule["path"]
        )

    return get(F.filter(table, fits), 0)
