"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same site.

Pages with similar URLs share a template, so lines in their longest common subsequence are removed as
boilerplate. Diffing misses boilerplate that varies between pages, such as adverts and comments, and
does not work for single-page sites. Markup is therefore also used where it labels boilerplate or
locates the article.

The first pass computes page outlines and deduplicates each site by content and by URL to select
representative pages. Pages are then range-partitioned evenly by URL, so a large site or duplicate
group is spread over many tasks. Each range receives its own representatives plus any candidate
neighbours from other ranges. Pages are parsed twice so that text is shuffled once and never
materialised. The result does not depend on the partition boundaries.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, groupby, islice, zip_longest
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    replace,
    rtrim,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.alignment import find_lcs_positions
from linkloom.llm.batches import (
    lengths_to_bounds,
    owners,
    run_bounds,
    slice_batches,
    sanitize_text,
)
from linkloom.llm.corpus import CorpusScratch
from linkloom.llm.line_roles import OUTSIDE, PARAGRAPH, classify_lines
from linkloom.llm.markup import Page
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.splits import get_shuffle_partitions

NEIGHBOURS = 3
PAGES_PER_RANGE = 50_000
URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)\??([^#]*)"

OUTLINE_SCHEMA = (
    "range int, key string, host string, address string, identity bigint, hashes binary, roles binary, "
    "page_id bigint, url string, lines string"
)
MAIN_TEXT_SCHEMA = "page_id bigint, url string, text string, n_chars bigint, partner_id bigint, n_shared_lines bigint"


def extract_main_text(pages: DataFrame, scratch: ScratchDir | None = None) -> DataFrame:
    """Extract the article ``text`` and its length ``n_chars`` for each ``(page_id, url, html)`` row.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    A page's neighbours are the three pages before and after it on the same host, at any distance,
    excluding its duplicates and other fetches of its URL. Pages with the same content or URL count
    once, represented by the first. ``partner_id`` is the neighbour used for the diff: the one with
    the longest common prefix of path and query, with ties going to the closer and then the earlier
    page. The ``n_shared_lines`` matching lines are removed. Since two articles may quote the same
    text, a paragraph of a declared article is removed only if there are at least three neighbours
    and all of them contain it.

    Null HTML produces empty text. Pages without a URL or partner are processed using markup alone.
    Returns one row per input row, even if ``page_id`` is null or duplicated. Other columns are ignored.
    The result is backed by a table in ``scratch``.
    """
    url = replace(sanitize_text("url"), lit("\t"))
    host, path, query = (regexp_extract(url, URL_PATTERN, group) for group in (1, 2, 3))
    keyed_pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
        lower(host).alias("host"),
        concat_ws("\t", rtrim(path, lit("/")), query).alias("address"),
    ).withColumn("key", concat_ws("\t", "host", "address", "page_id"))
    ranges = UrlRanges(keyed_pages.select("key"))
    outline_schema, main_text_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (OUTLINE_SCHEMA, MAIN_TEXT_SCHEMA)
    )

    def outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            rows = [
                row | outline(row["html"]) | {"range": ranges.of(row["key"])}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, outline_schema)

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site = Site("")
        for batch in slice_batches(batches, "lines"):
            results = []
            for page in batch.to_pylist():
                if page["host"] != site.host:
                    site = Site(page["host"])
                if page["lines"] is None:
                    site.pages.append(page)
                else:
                    results.append(_diff_page(page, site))
            yield pa.RecordBatch.from_pylist(results, main_text_schema)

    outlines = keyed_pages.mapInArrow(outline_batches, OUTLINE_SCHEMA)
    representatives = (scratch or CorpusScratch(pages.sparkSession)).store(
        _deduplicate_pages(outlines)
    )
    return (
        outlines.unionByName(ranges.deal(representatives), allowMissingColumns=True)
        .repartitionById(ranges.count, "range")
        .sortWithinPartitions("host", isnotnull("lines"), "key")
        .mapInArrow(diff_batches, MAIN_TEXT_SCHEMA)
    )


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Deduplicate each host's pages by identity and then by address, keeping the lowest key and dropping the text."""
    first_page = F.min(
        struct("key", "hashes", "identity", "range", "host", "address", "page_id")
    ).alias("first")
    pages = outlines.where(col("host") != "")
    for dedup_column in ("identity", "address"):
        pages = pages.groupBy("host", dedup_column).agg(first_page).select("first.*")
    return pages


class UrlRanges:
    """A balanced range partitioner for page keys. Only the few outlines needed across boundaries are collected."""

    def __init__(self, keys: DataFrame):
        partitioned_keys = keys.repartitionByRange(
            max(get_shuffle_partitions(keys), keys.count() // PAGES_PER_RANGE), "key"
        )
        lower_bounds = (
            partitioned_keys.groupBy(spark_partition_id())
            .agg(F.min("key").alias("key"))
            .collect()
        )
        self._cuts = sorted(row["key"] for row in lower_bounds)[1:]
        self._cut_hosts = [boundary.partition("\t")[0] for boundary in self._cuts]
        self.count = len(self._cuts) + 1

    def of(self, key: str) -> int:
        return bisect_right(self._cuts, key)

    def deal(self, representatives: DataFrame) -> DataFrame:
        """Keep each representative in its own range and replicate it to any range where it may be a neighbour."""
        replica_ranges = representatives.sparkSession.sparkContext.broadcast(
            self._visits(representatives)
        )

        def replicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                rows = [
                    row | {"range": target}
                    for row in batch.to_pylist()
                    for target in replica_ranges.value.get(row["key"], ())
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return representatives.mapInArrow(replicate_batches, representatives.schema)

    def _visits(self, representatives: DataFrame) -> dict[str, list[int]]:
        """Map each key to the other ranges that need it, propagating outlines across boundaries once in each direction."""
        boundary_pages = self._edges(representatives)
        replica_ranges = defaultdict(list)
        for step in (1, -1):
            propagated = []
            for boundary in range(len(self._cuts))[::step]:
                source, target = (boundary, boundary + 1)[::step]
                candidates = boundary_pages[source][::-step] + propagated
                propagated = _boundary_candidates(
                    [
                        page
                        for page in candidates
                        if page["host"] == self._cut_hosts[boundary]
                    ]
                )
                for page in propagated:
                    replica_ranges[page["key"]].append(target)
        return replica_ranges

    def _edges(self, representatives: DataFrame) -> dict[int, list[dict]]:
        """Collect the representatives that other ranges may need, grouped by range and sorted by key."""
        boundary_hosts = set(self._cut_hosts)

        def select_boundary_pages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for _, group in groupby(rows, itemgetter("range", "host")):
                pages = list(group)
                candidates = {
                    page["key"]: page
                    for step in (1, -1)
                    for page in _boundary_candidates(pages[::step])
                }
                yield pa.RecordBatch.from_pylist(list(candidates.values()), schema)

        split_site_pages = representatives.where(
            col("host").isin(boundary_hosts)
        ).select("key", "range", "host", "hashes")
        schema = to_arrow_schema(split_site_pages.schema)
        pages_by_range = defaultdict(list)
        sorted_pages = split_site_pages.repartitionById(
            self.count, "range"
        ).sortWithinPartitions("key")
        for row in sorted(
            sorted_pages.mapInArrow(
                select_boundary_pages, split_site_pages.schema
            ).collect()
        ):
            pages_by_range[row["range"]].append(row.asDict())
        return pages_by_range


def _boundary_candidates(pages: Sequence[dict]) -> list[dict]:
    """Select the representatives that may be neighbours of a page across a range boundary.

    ``pages`` holds the representatives on one side of the boundary, nearest first. A neighbour must lack
    one of the page's lines. Among those lacking a given line, at most one shares the page's identity and
    one its address, so only the nearest ``NEIGHBOURS + 2`` can be selected.
    """
    candidates = list(pages[: NEIGHBOURS + 2])
    needed_counts = Counter(
        line_hash for page in candidates for line_hash in set(_line_hashes(page))
    )
    for page in pages[len(candidates) :]:
        if missing_hashes := needed_counts.keys() - _line_hashes(page):
            candidates.append(page)
            needed_counts -= Counter(missing_hashes)
    return candidates


class Site:
    """The representative pages of one host that are available in a range, sorted by key."""

    def __init__(self, host: str):
        self.host = host
        self.pages: list[dict] = []

    def nearest_first(self, page: dict, content_hashes: set[int]) -> list[dict]:
        sides = [
            islice(self._outwards(page, content_hashes, step), NEIGHBOURS)
            for step in (-1, 1)
        ]
        neighbours = filter(None, chain.from_iterable(zip_longest(*sides)))
        return sorted(
            neighbours,
            key=lambda neighbour: -len(
                commonprefix([page["address"], neighbour["address"]])
            ),
        )

    def _outwards(
        self, page: dict, content_hashes: set[int], step: int
    ) -> Iterator[dict]:
        """Yield neighbours in one direction, skipping pages with the same URL or identity, or with all ``content_hashes``."""
        index = bisect_left(self.pages, page["key"], key=itemgetter("key")) - (step < 0)
        while content_hashes and 0 <= index < len(self.pages):
            candidate = self.pages[index]
            if (
                candidate["identity"] == page["identity"]
                or candidate["address"] == page["address"]
            ):
                index += step
            elif content_hashes.issubset(_line_hashes(candidate)):
                hashes, run_starts, run_ends = self._runs[index]
                positions = np.searchsorted(hashes, list(content_hashes))
                index = (
                    int(
                        run_starts[positions].max()
                        if step < 0
                        else run_ends[positions].min()
                    )
                    + step
                )
            else:
                yield candidate
                index += step

    @cached_property
    def _runs(self) -> list[np.ndarray]:
        """Each page's sorted line hashes, with the first and last index of the consecutive pages containing each hash."""
        hashes_by_page = [
            np.unique(np.frombuffer(page["hashes"], np.int64)) for page in self.pages
        ]
        hashes = np.concatenate(hashes_by_page)
        bounds = lengths_to_bounds([len(page_hashes) for page_hashes in hashes_by_page])
        order = np.argsort(hashes, kind="stable")
        page_indices = owners(bounds)[order]
        runs = run_bounds(hashes[order], page_indices - np.arange(len(page_indices)))
        table = np.tile(hashes, (3, 1))
        table[1:, order] = np.repeat(
            [page_indices[runs[:-1]], page_indices[runs[1:] - 1]], np.diff(runs), axis=1
        )
        return np.split(table, bounds[1:-1], axis=1)


def outline(html: str) -> dict:
    """Parse a page into line hashes, line roles, candidate content lines and an ``identity`` hash for deduplication."""
    page = Page(html)
    roles = classify_lines(page)
    candidates = [line for line, role in zip(page.lines, roles) if role != OUTSIDE]
    headlines = [line.text for line in candidates if line.element.block == "h1"]
    texts = [line.text for line in candidates]
    identity_parts = (
        [page.title, *headlines, max(texts, key=len)]
        if headlines
        else sorted(set(texts))
    )
    return {
        "identity": _hash("\n".join(identity_parts)),
        "hashes": np.array(
            [_hash(line.text) for line in page.lines], np.int64
        ).tobytes(),
        "roles": bytes(roles),
        "lines": "\n".join(texts),
    }


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _diff_page(page: dict, site: Site) -> dict:
    hashes, roles = _line_hashes(page), page["roles"]
    content_indices = [index for index, role in enumerate(roles) if role != OUTSIDE]
    content_hashes = {hashes[index] for index in content_indices}
    neighbours = site.nearest_first(page, content_hashes)
    shared_indices = (
        find_lcs_positions(hashes, _line_hashes(neighbours[0])) if neighbours else []
    )
    common_hashes = (
        content_hashes.intersection(*map(_line_hashes, neighbours))
        if len(neighbours) >= NEIGHBOURS
        else ()
    )
    removed_indices = {
        index
        for index in shared_indices
        if roles[index] != PARAGRAPH or hashes[index] in common_hashes
    }
    text = " ".join(
        line
        for index, line in zip(content_indices, page["lines"].split("\n"))
        if index not in removed_indices
    )
    partner_id = neighbours[0]["page_id"] if neighbours else None
    return page | {
        "text": text,
        "n_chars": len(text),
        "partner_id": partner_id,
        "n_shared_lines": len(shared_indices),
    }


def _line_hashes(page: dict) -> list[int]:
    return np.frombuffer(page["hashes"], np.int64).tolist()
