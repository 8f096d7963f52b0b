"""The main text of web pages, found as what a page does not share with the other pages of its host.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings that
recur on different pages. Blocks that they cover are the site's template and go; the unique runs stay.
A large host is worked on in cohorts, but every limit is applied to counts over all of its pages.

Repetition cannot expose reader comments, rotating adverts or anything on a host's only page. So the unique
runs are then confined to the page's article, and what the markup itself calls furniture is left out.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import (
    find_sorted,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_start_mask,
    sorted_distinct,
    slice_by_weight,
)
from tillworks.llm.frames import sanitize_text, with_computed_columns
from tillworks.llm.html_blocks import Element, Page
from tillworks.llm.suffix_array import (
    max_over_covering_windows,
    count_sharing_streams,
    substring_counts,
)
from tillworks.sources.scratch import materialize

EXTRACTED_SCHEMA = (
    "page_id bigint, url string, text string, n_chars bigint, n_template_blocks int"
)
# What a page takes up in a task besides its HTML.
PAGE_OVERHEAD_BYTES = 256
# A block belongs to the template if repeats cover this share of its words, and is a menu if links make up as much.
DOMINANT_SHARE = 0.8
# The elements that can hold an article without saying so. The page itself has no tag.
CONTAINER_TAGS = ("", "div", "section", "td")
LOW_BITS_MASK = (1 << 17) - 1


@dataclass(frozen=True)
class Repeats:
    """A substring is template if it has ``min_tokens`` tags and words and is on enough different pages of its host.

    That is two pages and ``min_share`` of them. Articles do quote each other, so within a page's article
    it is five pages and ``min_share_in_article``.
    """

    min_tokens: int = 5
    min_share: float = 0.02
    min_share_in_article: float = 2 / 3

    @property
    def rules(self) -> list[tuple[int, float]]:
        """The fewest pages and the least share of them, outside the article and within it."""
        return [(2, self.min_share), (5, self.min_share_in_article)]


def extract_main_text(
    pages: DataFrame, repeats: Repeats = Repeats(), cohort_bytes: int = 2 << 20
) -> DataFrame:
    """For each row of ``page_id``, ``url`` and ``html``: the first two, the main ``text`` and its ``n_chars``.

    ``n_template_blocks`` counts the blocks that were removed as repeats. Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by newlines. Pages of any length are
    read whole. A host of more than ``cohort_bytes`` is dealt at random into cohorts of about that size, each
    with a suffix array of its own. Their counts are added up, so ``cohort_bytes`` never changes a result.
    The pages are parsed and shuffled once per action, so write the result before using it several times.

    Null or empty HTML, and a page without an article, give an empty text. Pages without a readable host
    count as one host, and null ids and urls are carried along. Repeated rows and other copies of a page count
    as one page, and each keeps its row and its text. Other columns are ignored, and an empty table stays empty.
    """
    carried = col("page_id").cast("bigint"), col("url").cast("string")
    hosted = pages.select(
        *carried,
        sanitize_text("html").alias("html"),
        xxhash64(_extract_host()).alias("host"),
    )
    sized = hosted.withColumn(
        "size", octet_length("html").cast("bigint") + PAGE_OVERHEAD_BYTES
    )
    cohorts = _Cohorts(_parse_and_partition(sized, cohort_bytes), cohort_bytes)
    hosts = _with_common_article_paths(
        cohorts, _with_templates(cohorts, cohorts.hosts(), repeats), repeats
    )

    def extract_cohort(rows: pa.RecordBatch, host: dict) -> list:
        paths = set(host["paths"] or ())
        texts, removed = zip(
            *(draft.finish(paths) for draft in _analyze_cohort(rows, host, repeats))
        )
        return [rows["page_id"], rows["url"], texts, list(map(len, texts)), removed]

    return cohorts.map(hosts, extract_cohort, EXTRACTED_SCHEMA)


def _extract_host() -> Column:
    return lower(
        regexp_extract(
            sanitize_text("url"), r"^\s*(?:[^:/?#]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _parse(htmls: pa.Array) -> list:
    """Each page in packed form, its content sizes, the hash of its gist, and whether its markup names its article."""
    packed, contents, gists, marked = [], [], [], []
    for page in map(Page, htmls.to_pylist()):
        sizes = _content_sizes(page)
        packed.append(page.pack())
        contents.append(sizes)
        gists.append(xxhash.xxh3_64_intdigest("\n".join(_gist(page, sizes)).encode()))
        marked.append(bool(_find_marked_articles(page, sizes)))
    return [packed, contents, np.array(gists, np.uint64).view(np.int64), marked]


def _parse_and_partition(pages: DataFrame, cohort_bytes: int) -> DataFrame:
    """The pages, parsed and partitioned by ``host`` and ``cohort``.

    Only the hosts with several cohorts are broadcast, which is at most one short row per ``cohort_bytes`` of HTML.
    """
    counted = pages.groupBy("host").agg(
        ceil(F.sum("size") / cohort_bytes).alias("cohorts")
    )
    large = broadcast(materialize(counted.where("cohorts > 1")))
    ddl = "page binary, content array<bigint>, gist bigint, marked boolean"
    parsed = with_computed_columns(pages, col("html"), _parse, ddl).join(
        large, "host", "left"
    )
    cohort = pmod(xxhash64("page_id", "url", "page"), coalesce("cohorts", lit(1)))
    return (
        parsed.withColumn("cohort", cohort)
        .drop("html", "cohorts")
        .repartition("host", "cohort")
    )


@dataclass(frozen=True)
class _Cohorts:
    """Parsed pages, to be worked on in parts of one host that hold at most ``size`` bytes of HTML or a single page.

    The shuffle behind ``dealt`` is the only copy of the pages on disk. Spark reuses it for every pass, provided that
    all passes are in one plan and none pushes a filter or a projection below it. So results of passes must not be
    materialized, and the rows and columns that a pass does not need are left out in Python.
    """

    dealt: DataFrame
    size: int

    def hosts(self) -> DataFrame:
        """Each host's ``bytes``, ``rows``, distinct ``pages``, ``last_cohort`` and whether it is ``all_marked``."""
        schema = self.dealt.select("host", "cohort", "size", "gist", "marked").schema

        def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.select(schema.names) for batch in batches)

        totals = [
            "sum(size) AS bytes",
            "count(*) AS rows",
            "count(DISTINCT gist) AS pages",
        ]
        totals += ["max(cohort) AS last_cohort", "min(marked) AS all_marked"]
        return (
            self.dealt.mapInArrow(narrowed, schema)
            .groupBy("host")
            .agg(*map(expr, totals))
        )

    def map(
        self,
        hosts: DataFrame,
        work: Callable[[pa.RecordBatch, dict], Sequence],
        ddl: str,
    ) -> DataFrame:
        """Call ``work(rows, host)``, which returns the columns ``ddl``, on each part of these hosts.

        A host's row travels once to each of its cohorts, and is joined to the first page there.
        """
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        size = self.size
        facts = hosts.selectExpr(
            "host AS to_host",
            "explode(sequence(0, last_cohort)) AS to_cohort",
            "struct(*) facts",
        )
        in_cohort = Window.partitionBy("host", "cohort").orderBy("gist")
        placed = self.dealt.withColumn("place", row_number().over(in_cohort))
        first_page = expr("host = to_host AND cohort = to_cohort AND place = 1")
        together = placed.join(facts.hint("merge"), first_page, "left").select(
            *self.dealt.columns, "facts"
        )

        def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            host = {}
            for batch in batches:
                keys = batch["host"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(run_start_mask(keys)), len(batch)]
                ):
                    rows = batch[start:end]
                    host = rows["facts"][0].as_py() or host
                    if host.get("host") == keys[start]:
                        for part in slice_by_weight(rows["size"].to_numpy(), size):
                            yield pa.record_batch(
                                list(work(rows[part], host)), schema=schema
                            )

        mapped.__name__ = work.__name__
        return together.mapInArrow(mapped, ddl)


class _Streams:
    """The ``tokens`` of several pages, each closed by one of its own, with the ``page`` that each is on.

    ``hashes`` identifies the substring of ``length`` tokens from each on, if it is ``whole`` within its page.
    """

    def __init__(self, pages: list[bytes], length: int):
        closed = [
            b"%b \n%d" % (stream, position) for position, stream in enumerate(pages)
        ]
        split = pc.split_pattern(pa.array(closed, pa.binary()), " ")
        encoded = split.flatten().dictionary_encode()
        lengths = split.value_lengths().to_numpy()
        self.tokens = encoded.indices.to_numpy()
        self.page = lengths_to_run_ids(lengths)
        self.whole = (
            np.arange(len(self.page)) + length
            < lengths_to_offsets(lengths)[1:][self.page]
        )
        of_tokens = np.pad(hash_strings(encoded.dictionary)[self.tokens], (0, length))
        hashes = np.zeros(len(self.page), np.uint64)
        for shift in range(length):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += of_tokens[shift : shift + len(hashes)]
        self.hashes = hashes.view(np.int64)

    def find(self, substrings: list[int] | None) -> np.ndarray:
        """For each token, the position of its substring among these sorted hashes, or -1."""
        table = np.array(substrings or (), np.int64)
        at = np.full(len(self.hashes), -1)
        # Most substrings are ruled out by their low bits, which is faster than a search.
        occupied = np.zeros(LOW_BITS_MASK + 1, bool)
        occupied[table & LOW_BITS_MASK] = True
        likely = np.flatnonzero(occupied[self.hashes & LOW_BITS_MASK] & self.whole)
        at[likely] = find_sorted(table, self.hashes[likely])
        return at


def _with_templates(cohorts: _Cohorts, hosts: DataFrame, repeats: Repeats) -> DataFrame:
    """Add the sorted hashes of the ``substrings`` that reach a limit of their host, and the pages ``sharing`` each.

    A part that holds a share of the host's bytes reports what is on more than that share of half the limit, which
    may be a single page. All that goes unreported of a substring thus adds up to at most half the limit, so one
    that reaches it is reported on at least the other half. Those are then counted exactly, with copies as one page.
    For that, a part gives one row per distinct page, with the positions of its substrings among the candidates.
    """
    lowest = least(
        *(greatest(lit(floor), share * col("pages")) for floor, share in repeats.rules)
    )
    hosts = hosts.withColumn("lowest", lowest)

    def streams_of(rows: pa.RecordBatch) -> _Streams:
        return _Streams(
            list(map(Page.unpack_stream, rows["page"].to_pylist())), repeats.min_tokens
        )

    def report_repeats(rows: pa.RecordBatch, host: dict) -> list:
        streams = streams_of(rows)
        distinct = rows["gist"].dictionary_encode().indices.to_numpy()
        counts, starts = substring_counts(
            streams.tokens, distinct[streams.page], repeats.min_tokens
        )
        needed = host["lowest"] / 2 * rows["size"].to_numpy().sum() / host["bytes"]
        starts = starts[streams.whole[starts] & (counts[starts] > needed)]
        of_host = (np.full(len(starts), host[name]) for name in ("host", "lowest"))
        return [*of_host, streams.hashes[starts], counts[starts]]

    def find_candidates(rows: pa.RecordBatch, host: dict) -> list:
        streams, (gists, distinct) = streams_of(rows), np.unique(
            rows["gist"].to_numpy(), return_inverse=True
        )
        at = streams.find(host["substrings"])
        page, at = np.divmod(
            sorted_distinct((distinct[streams.page] << 32 | at)[at >= 0]), 1 << 32
        )
        held = to_list_array(
            at.astype(np.int32), np.bincount(page, minlength=len(gists))
        )
        return [np.full(len(gists), host["host"]), gists, held]

    reported = cohorts.map(
        hosts,
        report_repeats,
        "host bigint, lowest double, substring bigint, count bigint",
    )
    summed = reported.groupBy("host", "lowest", "substring").agg(
        F.sum("count").alias("count")
    )
    listed = sort_array(collect_list("substring")).alias("substrings")
    hosts = hosts.join(
        summed.where("count >= lowest / 2").groupBy("host").agg(listed), "host", "left"
    )

    searched = hosts.where("substrings IS NOT NULL")
    found = cohorts.map(
        searched, find_candidates, "host bigint, gist bigint, held array<int>"
    )
    merged = found.groupBy("host", "gist").agg(
        array_distinct(flatten(collect_set("held"))).alias("held")
    )
    counted = (
        merged.select("host", explode("held").alias("position"))
        .groupBy("host", "position")
        .count()
    )
    # Every candidate is on some page, so the counts line up with the substrings.
    in_order = sort_array(collect_list(struct("position", "count")))["count"].alias(
        "sharing"
    )
    hosts = hosts.join(counted.groupBy("host").agg(in_order), "host", "left")
    reaching = F.filter(
        arrays_zip("substrings", "sharing"),
        lambda pair: pair["sharing"] >= col("lowest"),
    )
    return hosts.withColumns(
        {name: reaching[name] for name in ("substrings", "sharing")}
    )


def _with_common_article_paths(
    cohorts: _Cohorts, hosts: DataFrame, repeats: Repeats
) -> DataFrame:
    """Add the ``paths`` at which a host's pages usually have their article. Only unmarked pages ask for them."""

    def vote(rows: pa.RecordBatch, host: dict) -> list:
        votes = Counter(
            draft.guess.path for draft in _analyze_cohort(rows, host, repeats)
        )
        return [
            [host["host"]] * len(votes),
            [_vote_threshold(host["rows"])] * len(votes),
            [*votes],
            [*votes.values()],
        ]

    votes = cohorts.map(
        hosts.where("NOT all_marked"),
        vote,
        "host bigint, needed double, path bigint, votes bigint",
    )
    usual = (
        votes.groupBy("host", "needed", "path")
        .agg(F.sum("votes").alias("votes"))
        .where("votes > needed")
    )
    return hosts.join(
        usual.groupBy("host").agg(collect_list("path").alias("paths")), "host", "left"
    )


def _vote_threshold(rows: int) -> float:
    return max(2, rows / 4)


@dataclass(frozen=True)
class _Draft:
    """A page with the content ``sizes`` of its blocks, those ``covered`` under either limit, and its likely article."""

    page: Page
    sizes: np.ndarray
    covered: np.ndarray
    guess: Element

    def finish(self, usual_paths: set[int]) -> tuple[str, int]:
        """The main text and the number of template blocks."""
        article = _article_blocks(self.page, self.guess, usual_paths)
        template, everywhere = self.covered.copy()
        template[article] = everywhere[article]
        kept = np.flatnonzero((self.sizes * ~template)[article]) + article.start
        return "\n".join(self.page.blocks[position].text for position in kept), int(
            template.sum()
        )


def _analyze_pages(
    pages: list[Page],
    contents: Sequence[np.ndarray],
    sharing: np.ndarray,
    host_pages: int,
    repeats: Repeats,
) -> Iterator[_Draft]:
    """``sharing`` has, for each token of the pages' streams, the most pages that share a substring over it."""
    covered_before = np.stack(
        [
            lengths_to_offsets(sharing >= max(floor, share * host_pages))
            for floor, share in repeats.rules
        ]
    )
    for page, sizes, offset in zip(
        pages, contents, lengths_to_offsets([page.n_tokens + 1 for page in pages])
    ):
        starts, ends = (
            np.array([(block.start, block.end) for block in page.blocks], np.int64)
            .reshape(-1, 2)
            .T
            + offset
        )
        covered = covered_before[:, ends] - covered_before[
            :, starts
        ] >= DOMINANT_SHARE * (ends - starts)
        yield _Draft(
            page,
            sizes,
            covered,
            _find_article_candidate(page, sizes, sizes * ~covered[0]),
        )


def _analyze_cohort(
    rows: pa.RecordBatch, host: dict, repeats: Repeats
) -> Iterator[_Draft]:
    pages = list(map(Page.unpack, rows["page"].to_pylist()))
    at = _Streams([page.stream for page in pages], repeats.min_tokens).find(
        host["substrings"]
    )
    from_here = np.array([*(host["sharing"] or ()), 1])[at]
    contents = rows["content"].to_numpy(zero_copy_only=False)
    return _analyze_pages(
        pages,
        contents,
        max_over_covering_windows(from_here, repeats.min_tokens),
        host["pages"],
        repeats,
    )


def extract_host_texts(htmls: list[str], repeats: Repeats) -> list[tuple[str, int]]:
    """The main text and the number of template blocks of each page of a host that fits in memory."""
    pages = [Page(html) for html in htmls]
    contents = list(map(_content_sizes, pages))
    numbers: dict[tuple[str, ...], int] = {}
    distinct = np.array(
        [numbers.setdefault(gist, len(numbers)) for gist in map(_gist, pages, contents)]
    )
    streams = _Streams([page.stream for page in pages], repeats.min_tokens)
    sharing = count_sharing_streams(
        streams.tokens, distinct[streams.page], repeats.min_tokens
    )
    drafts = list(_analyze_pages(pages, contents, sharing, len(numbers), repeats))
    votes = Counter(draft.guess.path for draft in drafts)
    usual_paths = {
        path for path, count in votes.items() if count > _vote_threshold(len(pages))
    }
    return [draft.finish(usual_paths) for draft in drafts]


def _content_sizes(page: Page) -> np.ndarray:
    """The length of each block, or 0 if it is furniture by its markup or lies in an element that is mostly links.

    Layout wrappers often have names like "with-sidebar", and some sites put the whole page in a form. So an
    element is not furniture if it holds a headline along with an article or most of the page's text. Nor is
    the header of an article.
    """
    sizes = np.array([len(block.text) for block in page.blocks], np.int64)
    chars = [0, *accumulate(sizes.tolist())]
    link_chars = [0, *accumulate(block.link_chars for block in page.blocks)]
    headline, article = np.zeros((2, len(sizes)), bool)
    for element in page.elements:
        if element.article or element.tag == "h1":
            (article if element.article else headline)[element.blocks] = True

    content = sizes.copy()
    for element in page.elements:
        size = chars[element.end] - chars[element.first]
        inside = element.blocks
        if element.furniture:
            wraps_content = (
                article[inside].any()
                or element.tag != "header"
                and 2 * size > chars[-1]
            )
            if not (wraps_content and headline[inside].any()):
                content[inside] = 0
        elif link_chars[element.end] - link_chars[
            element.first
        ] > DOMINANT_SHARE * size and element.tag not in ("p", "h1"):
            if element.end - element.first > 1 or not article[inside].any():
                content[inside] = 0
    return content


def _gist(page: Page, sizes: np.ndarray) -> tuple[str, ...]:
    """The longest blocks that make up most of a page's content. Copies of a page agree in them."""
    longest = np.argsort(-sizes, kind="stable")
    needed = lengths_to_offsets(sizes[longest])[:-1] < 0.95 * sizes.sum()
    return tuple(page.blocks[position].text for position in longest[needed])


def _find_marked_articles(page: Page, sizes: np.ndarray) -> list[Element]:
    return [
        element
        for element in page.elements
        if element.article and sizes[element.blocks].any()
    ]


def _find_article_candidate(
    page: Page, sizes: np.ndarray, unique: np.ndarray
) -> Element:
    """The element that seems to be the article, given the length of each block's content and unique content.

    This is the article element around the headline, or else the largest. On a page without any it is the
    innermost container that holds the headline, if there is one, and most of the unique text.
    """
    titles = [
        element.first
        for element in page.elements
        if element.tag == "h1" and unique[element.blocks].any()
    ]

    def titled(elements: list[Element]) -> list[Element]:
        return [
            element
            for element in elements
            if titles and element.first <= titles[0] < element.end - 1
        ]

    if declared := _find_marked_articles(page, sizes):
        largest = max(
            declared,
            key=lambda element: (element.tag == "article", sizes[element.blocks].sum()),
        )
        return [largest, *titled(declared)][-1]
    before = lengths_to_offsets(unique)
    containers = [element for element in page.elements if element.tag in CONTAINER_TAGS]
    heavy = [
        element
        for element in containers
        if 2 * (before[element.end] - before[element.first]) > before[-1]
    ]
    return (titled(heavy) or heavy or containers[:1])[-1]


def _article_blocks(page: Page, guess: Element, usual_paths: set[int]) -> slice:
    """The range of blocks that is the page's article.

    Long comments can widen the guess of an unmarked article, so it is narrowed to where the host's other
    pages usually have theirs. It then spans all the elements of that path, such as the sections of a text.
    """
    if guess.article:
        return guess.blocks
    inside = [
        element
        for element in page.elements
        if guess.first <= element.first < element.end <= guess.end
    ]
    path = [guess, *(element for element in inside if element.path in usual_paths)][
        -1
    ].path
    parts = [element for element in page.elements if element.path == path]
    return slice(parts[0].first, parts[-1].end)
