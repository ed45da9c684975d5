"""Extract the main text of web pages using per-host consensus on container paths.

Each page votes for the path of its highest-scoring container. Votes are aggregated by host, and the
pages are then parsed again using the winning paths. A page whose article is shorter than its
unlabeled comments or sidebar is therefore still extracted from the same path as the rest of its
site. The same aggregation detects containers whose text is static across a host, such as a notice
inside every article.

Votes are partially aggregated before the shuffle. The pages themselves are shuffled only if the
host table is too large to broadcast, in which case Spark splits the skewed partitions.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.page_outline import Container, Outline, parse_outline
from cartlake.llm.tasks import TEXT_COLUMN, decoded, map_texts
from cartlake.sources.scratch import materialize

# A winning path needs votes from this fraction of its host's pages, so a host has at most 50 winners.
MIN_VOTE_SHARE = 0.02
MIN_VOTES = 2
MIN_REPEATS = 3

_PATH_VOTES_SCHEMA = (
    "ballots array<struct<path string, voted boolean, text_hash int, article_hash int>>"
)


def extract_main_text(
    pages: DataFrame, consensus: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url, text and path (the source container) for each (page_id, url, html).

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and comments. Blocks appear in document order, one per line, with HTML entities decoded and
    whitespace collapsed. `consensus` is a precomputed result of `vote_on_paths`; if omitted, it is
    computed from `pages`.

    A page with no host, or with none of its host's winning paths, falls back to its own
    highest-scoring container; ties go to the first. Pages are never truncated, and null or empty
    html yields empty text. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    consensus = materialize(vote_on_paths(pages)) if consensus is None else consensus

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts, paths = [], []
        rules = zip(batch["winners"].to_pylist(), batch["unchanging"].to_pylist())
        for html, (winning_paths, static_paths) in zip(
            decoded(batch[TEXT_COLUMN]), rules
        ):
            page = parse_outline(html)
            selected = _select_containers(page, winning_paths or [])
            texts.append(
                "\n".join(_blocks_within(page, selected, set(static_paths or [])))
            )
            paths.append(selected[0].path)
        return {"text": texts, "path": paths}

    pages_with_rules = pages.select("page_id", "url", "html", _host()).join(
        consensus, "host", "left"
    )
    output_schema = "text string, path string"
    return map_texts(
        pages_with_rules,
        "html",
        extract_batch,
        output_schema,
        ["page_id", "url"],
        ["winners", "unchanging"],
    )


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """Aggregate the path votes of pages (url, html) into (host, winners, unchanging).

    A path wins if most pages containing it vote for it; winners are sorted by descending
    confidence. A path is static (`unchanging`) if it appears with identical text on at least half
    of the host's pages while their articles differ.
    """

    def compute_votes(batch: pa.RecordBatch) -> dict:
        return {
            "ballots": [
                _compute_path_votes(parse_outline(html))
                for html in decoded(batch[TEXT_COLUMN])
            ]
        }

    def is_constant(col_name: str) -> Column:
        return F.min(col_name) == F.max(col_name)

    pages_with_host = pages.select(_host(), "html").filter(F.col("host").isNotNull())
    path_stats = materialize(
        map_texts(pages_with_host, "html", compute_votes, _PATH_VOTES_SCHEMA, ["host"])
        .select("host", F.inline("ballots"))
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("voted").alias("votes"),
            (is_constant("text_hash") & ~is_constant("article_hash")).alias("repeats"),
        )
        .filter(F.col("pages") >= MIN_VOTES)
    )
    host_counts = path_stats.filter(F.col("path") == "body").select(
        "host", F.col("pages").alias("host_pages")
    )
    votes = F.col("votes")
    path_pages = F.col("pages")
    host_pages = F.col("host_pages")
    is_winner = (
        (2 * votes > path_pages)
        & (votes >= MIN_VOTES)
        & (votes >= MIN_VOTE_SHARE * host_pages)
    )
    is_static = (
        F.col("repeats") & (path_pages >= MIN_REPEATS) & (2 * path_pages >= host_pages)
    )
    smoothed_miss_rate = (path_pages - votes + 1) / (path_pages + 2)
    return (
        path_stats.join(host_counts, "host")
        .filter(is_winner | is_static)
        .groupBy("host")
        .agg(
            F.array_sort(
                F.collect_list(F.when(~is_static, F.struct(smoothed_miss_rate, "path")))
            )["path"],
            F.array_sort(F.collect_list(F.when(is_static, F.col("path")))),
        )
        .toDF("host", "winners", "unchanging")
    )


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _compute_path_votes(page: Outline) -> list[tuple[str, bool, int, int]]:
    """Return (path, voted, text_hash, article_hash) per path, or nothing if the page has no text."""
    if not page.blocks:
        return []
    container_hashes = dict.fromkeys(page.containers, 0)
    for container, text in page.blocks:
        container_hashes[container] += xxhash.xxh3_64_intdigest(text.encode())
    path_hashes: dict[str, int] = {}
    for container in reversed(page.containers):
        if container.parent and not container.furniture:
            container_hashes[container.parent] += container_hashes[container]
        path_hashes[container.path] = (
            path_hashes.get(container.path, 0) + container_hashes[container]
        ) % 2**31
    best_path = _best_container(page.containers).path
    return [
        (path, path == best_path, text_hash, path_hashes[best_path])
        for path, text_hash in path_hashes.items()
    ]


def _select_containers(page: Outline, winning_paths: list[str]) -> list[Container]:
    """Select the highest-scoring container on the first winning path that has text.

    Unless it is unnamed, also include containers with the same path, label and boilerplate flag.
    """
    candidates = [
        [c for c in page.containers if c.path == path] for path in winning_paths
    ]
    candidates = [containers for containers in candidates if containers] or [
        page.containers
    ]
    best = _best_container(
        next(
            (group for group in candidates if _best_container(group).score),
            candidates[0],
        )
    )
    if best.is_unnamed:
        return [best]
    match_key = best.path, best.label, best.furniture
    return [c for c in page.containers if (c.path, c.label, c.furniture) == match_key]


def _best_container(containers: list[Container]) -> Container:
    return max(containers, key=lambda container: container.score)


def _blocks_within(
    page: Outline, selected: list[Container], static_paths: set[str]
) -> Iterator[str]:
    included = set(selected)
    for container in page.containers:
        if container.parent in included and not (
            container.furniture or container.path in static_paths
        ):
            included.add(container)
    return (text for container, text in page.blocks if container in included)
