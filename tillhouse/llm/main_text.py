"""Extract the main text of web pages by removing each host's template.

Each page is tokenized into words plus start and end markers for each block. A host's token
streams are concatenated, and a suffix array finds the runs (token n-grams) that occur on many
distinct pages. Text covered by these runs is template text. Boilerplate that does not repeat, such
as reader comments, rotating ads or the menu of a single-page host, is then detected from markup:
the names of page sections, and the layout of blocks that are far from the title.

Large hosts are hash-partitioned into shards of bounded size. Each distinct page is counted in
exactly one shard, wherever its duplicates land. Shards only generate candidate runs, which are then
counted across all of the host's distinct pages, so sharding and duplicates do not affect the template.
"""

from dataclasses import dataclass
from itertools import compress, pairwise
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.arrays import (
    value_counts_by_run,
    find,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from tillhouse.llm.corpus import Workspace, make_batched_udf, with_row_key
from tillhouse.llm.page_blocks import (
    ARTICLE,
    FOREIGN,
    FURNITURE,
    PROSE,
    UNMARKED,
    parse_blocks,
)
from tillhouse.llm.suffix_array import find_shared_substrings
from tillhouse.llm.words import NON_BLANK, Words, hash_sequences
from tillhouse.operators.frames import (
    with_sql_columns,
    aliased_exprs,
    project,
    repartition_for_parallelism,
    union_all,
)

_HOST_EXPR = r"lower(regexp_extract(coalesce(row.url, ''), r'^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)', 1))"
_SHARD_BYTES = 1 << 20
# A shard with few pages emits every run as a candidate. This minimum avoids that work without changing the result.
_MIN_PAGES_PER_SHARD = 64
# Minimum fraction of covered words to treat a whole block as template, and a page as a near-duplicate.
_TEMPLATE_BLOCK, _COPIED_PAGE = 0.7, 0.9
# Minimum fraction of a page's remaining words that an ancestor of the title must contain to be the article core.
_ARTICLE_SHARE = 0.5

_BLOCKS_TYPE = "array<struct<text string, element bigint, kind tinyint, closeness int, layout tinyint>>"
_PAGES_SCHEMA = "host string not null, shard bigint, digest bigint"
_CANDIDATES_SCHEMA = "host string, shards bigint, run bigint, pages bigint"
_COUNTS_SCHEMA = f"{_CANDIDATES_SCHEMA}, searched bigint"


@dataclass(frozen=True)
class ExtractionConfig:
    """Template detection thresholds.

    A run of ``run_tokens`` tokens is template if it occurs on at least ``share`` of a host's distinct
    pages, and on at least two. Articles quote and copy each other, so inside a marked article a run must
    meet the stricter ``firm_share`` and ``firm_pages``. If ``use_markup`` is false, only repetition is used.
    """

    run_tokens: int = 8
    share: float = 0.3
    firm_share: float = 0.7
    firm_pages: int = 6
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and count of matched ``template_words``.

    Blocks are joined with newlines, and null or empty ``html`` yields empty text. Pages with the
    same visible text, including duplicate rows, are counted once but each get an output row. Pages
    whose ``url`` has no host are grouped together as a separate host.
    """
    rows = project(
        with_row_key(pages, "page_id", "html"),
        "key",
        "page_id",
        "row.url",
        "html",
        host=_HOST_EXPR,
    )
    parse_udf = make_batched_udf(
        lambda htmls: _parse_pages(htmls, config), _BLOCKS_TYPE
    )
    parsed = _assign_shards(rows).select(
        "host", "shard", "shards", "page_id", "url", parse_udf("html").alias("blocks")
    )
    with_digest = with_sql_columns(
        parsed, digest="xxhash64(blocks.text, blocks.element)"
    )
    # All passes reuse this shuffle, so each page is parsed only once.
    shards = repartition_for_parallelism(with_digest, "host", "shard").groupBy(
        "host", "shard"
    )
    templates = _detect_templates(shards, config)
    schema = project(
        rows, "page_id", "url", text="string(NULL)", template_words="bigint(NULL)"
    ).schema
    cogrouped = shards.cogroup(templates.groupBy("host", "shard"))
    return cogrouped.applyInArrow(
        lambda shard, template: _remove_boilerplate(shard, template, config), schema
    )


def _detect_templates(shards: GroupedData, config: ExtractionConfig) -> DataFrame:
    """Return each host's template runs, replicated to each of its shards.

    A shard emits the runs that reach half the required share of its assigned pages. Unreported
    occurrences of a run therefore total less than half that share of the host's pages. For a template
    run, the reported counts make up at least the other half, so there are no false negatives.
    """
    page_digests = shards.applyInArrow(
        lambda shard: shard.select(["host", "shard", "digest"]), _PAGES_SCHEMA
    )
    distinct_pages = page_digests.groupBy("host", "digest").agg(
        *aliased_exprs(shard="min(shard)")
    )
    hosts = distinct_pages.groupBy("host").agg(*aliased_exprs(searched="count(shard)"))
    all_shards_expr = "explode(sequence(0L, shards - 1))"

    cogrouped = shards.cogroup(distinct_pages.groupBy("host", "shard"))
    shard_runs = cogrouped.applyInArrow(
        lambda shard, assigned: _find_candidate_runs(shard, assigned, config),
        _CANDIDATES_SCHEMA,
    )
    host_runs = (
        shard_runs.groupBy("host", "shards", "run")
        .agg(*aliased_exprs(pages="sum(pages)"))
        .join(hosts, "host")
    )
    frequent_runs = host_runs.filter(
        f"pages >= floor(searched * double({config.share / 2}))"
    )
    candidates = project(frequent_runs, "host", "shards", "run", shard=all_shards_expr)

    cogrouped = shards.cogroup(
        union_all([candidates, distinct_pages]).groupBy("host", "shard")
    )
    counts = cogrouped.applyInArrow(
        lambda shard, lookups: _count_candidate_runs(shard, lookups, config),
        _COUNTS_SCHEMA,
    )
    runs = counts.groupBy("host", "shards", "run").agg(
        *aliased_exprs(pages="sum(pages)", share="sum(pages) / sum(searched)")
    )
    return project(
        runs.filter(f"share >= {config.share} AND pages > 1"),
        "host",
        "run",
        firm=f"share >= {config.firm_share} AND pages >= {config.firm_pages}",
        shard=all_shards_expr,
    )


def _assign_shards(rows: DataFrame) -> DataFrame:
    shards_by_size = (
        f"ceil(sum(coalesce(octet_length(html), 0) + 100) / {_SHARD_BYTES})"
    )
    hosts = rows.groupBy("host").agg(
        *aliased_exprs(
            shards=f"least({shards_by_size}, count(*) DIV {_MIN_PAGES_PER_SHARD})"
        )
    )
    large_hosts = Workspace(rows.sparkSession).save(hosts.filter("shards > 1"))
    with_shard_count = with_sql_columns(
        rows.join(large_hosts, "host", "left"), shards="coalesce(shards, 1)"
    )
    return with_sql_columns(with_shard_count, shard="pmod(xxhash64(key), shards)")


def _parse_pages(htmls: pa.Array, config: ExtractionConfig) -> pa.Array:
    pages = [parse_blocks(html) for html in htmls.to_pylist()]
    blocks = [block for page in pages for block in page]
    block_structs = to_struct_array(
        text=pa.array([block.text for block in blocks], pa.string()),
        element=np.array([crc32(block.element.encode()) for block in blocks], np.int64),
        kind=np.array(
            [block.kind if config.use_markup else UNMARKED for block in blocks], np.int8
        ),
        closeness=np.array(
            [block.closeness * config.use_markup for block in blocks], np.int32
        ),
        layout=np.array([block.layout for block in blocks], np.int8),
    )
    return to_list_array(block_structs, [len(page) for page in pages])


class _TokenStream:
    """The concatenated tokens of a shard's pages. Each page ends with a unique sentinel token."""

    def __init__(self, shard: pa.Table):
        pages = shard["blocks"].combine_chunks()
        self.blocks = pages.flatten()
        self.block_counts = pages.value_lengths().to_numpy()
        self.words = Words(self.blocks.field("text"), NON_BLANK, fold_case=False)
        self.page_of_block = run_indices(self.block_counts)
        block_offsets = lengths_to_offsets(self.words.counts + 2)
        block_starts = block_offsets[:-1] + self.page_of_block
        self.offsets = block_offsets[lengths_to_offsets(self.block_counts)] + np.arange(
            len(pages) + 1
        )
        self.word_places = concat_ranges(block_starts + 1, self.words.counts)
        self.tokens = np.empty(self.offsets[-1], np.uint64)
        self.tokens[self.word_places] = self.words.hashes
        self.tokens[block_starts] = mix64(self.blocks.field("element").to_numpy() + 1)
        self.tokens[block_starts + self.words.counts + 1] = mix64(
            self.tokens[block_starts]
        )
        self.tokens[self.offsets[1:] - 1] = mix64(-1 - np.arange(len(pages)))

    def find_runs(
        self, run_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and its index in ``run_hashes``, which must be sorted."""
        starts = np.arange(max(len(self.tokens) - length + 1, 0))
        run_ids = find(run_hashes, hash_sequences(self.tokens, starts, starts + length))
        return starts[run_ids >= 0], run_ids[run_ids >= 0]


def _select_pages_by_digest(shard: pa.Table, digests: pa.ChunkedArray) -> pa.Table:
    return shard.take(pc.index_in(digests, shard["digest"]))


def _find_candidate_runs(
    shard: pa.Table, assigned: pa.Table, config: ExtractionConfig
) -> pa.Table:
    stream = _TokenStream(_select_pages_by_digest(shard, assigned["digest"]))
    # If the host has multiple shards, a run's second page may be in another shard.
    min_pages = max(
        ceil(len(assigned) * config.share / 2),
        1 if shard["shards"][0].as_py() > 1 else 2,
    )
    starts, page_counts = find_shared_substrings(
        stream.tokens,
        run_indices(np.diff(stream.offsets)),
        config.run_tokens,
        min_pages,
    )
    host_columns = {
        name: pa.repeat(shard[name][0], len(starts)) for name in ("host", "shards")
    }
    run_hashes = hash_sequences(stream.tokens, starts, starts + config.run_tokens)
    return pa.table(host_columns | {"run": run_hashes, "pages": page_counts})


def _count_candidate_runs(
    shard: pa.Table, lookups: pa.Table, config: ExtractionConfig
) -> pa.Table:
    """Count pages per run. Each row of ``lookups`` has either a ``run`` to count or the ``digest`` of a page to search."""
    pages = _select_pages_by_digest(shard, lookups["digest"].drop_null())
    runs = lookups.filter(lookups["run"].is_valid()).sort_by("run")
    stream = _TokenStream(pages)
    starts, run_ids = stream.find_runs(runs["run"].to_numpy(), config.run_tokens)
    _, distinct_runs_per_page, _ = value_counts_by_run(
        run_ids, np.diff(np.searchsorted(starts, stream.offsets))
    )
    counts = {
        "pages": np.bincount(distinct_runs_per_page, minlength=len(runs)),
        "searched": np.full(len(runs), len(pages)),
    }
    return pa.table({name: runs[name] for name in ("host", "shards", "run")} | counts)


def _remove_boilerplate(
    shard: pa.Table, template: pa.Table, config: ExtractionConfig
) -> pa.Table:
    stream = _TokenStream(shard)
    runs = template.sort_by("run")
    starts, run_ids = stream.find_runs(runs["run"].to_numpy(), config.run_tokens)
    template_mask = _mark_template_words(stream, starts, config.run_tokens)
    firm_mask = _mark_template_words(
        stream, starts[runs["firm"].to_numpy()[run_ids]], config.run_tokens
    )

    kinds = np.repeat(stream.blocks.field("kind").to_numpy(), stream.words.counts)
    page_of_word = np.repeat(stream.page_of_block, stream.words.counts)

    def count_per_page(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(page_of_word[word_mask], minlength=len(shard))

    has_article = (count_per_page(kinds == ARTICLE) > 0)[page_of_word]
    is_content = (kinds != FURNITURE) & ~(has_article & (kinds == UNMARKED))
    is_template = np.where(kinds == ARTICLE, firm_mask, template_mask)
    # A page with almost no unique content is a near-duplicate of another, so preserve the text they share.
    is_near_duplicate = (
        count_per_page(is_template & is_content)
        > _COPIED_PAGE * count_per_page(is_content)
    )[page_of_word]
    is_template = np.where(
        is_near_duplicate & is_content, firm_mask & ~has_article, is_template
    )
    texts = pa.array(
        _join_blocks(
            stream, _filter_to_article_core(stream, is_content & ~is_template)
        ),
        pa.string(),
    )
    results = {"text": texts, "template_words": count_per_page(is_template)}
    return pa.table({"page_id": shard["page_id"], "url": shard["url"], **results})


def _mark_template_words(
    stream: _TokenStream, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of template words.

    A whole block is marked if runs cover most of it, or all of it inside an article. In other
    blocks, only spans of at least ``length`` covered words are marked.
    """
    in_run = np.zeros(len(stream.tokens), bool)
    in_run[starts[:, None] + np.arange(length)] = True
    is_covered = in_run[stream.word_places]
    block_of_word = run_indices(stream.words.counts)
    min_coverage = np.where(
        stream.blocks.field("kind").to_numpy() == ARTICLE, 1, _TEMPLATE_BLOCK
    )
    is_template_block = (
        np.bincount(block_of_word[is_covered], minlength=len(stream.blocks))
        >= min_coverage * stream.words.counts
    )
    span_lengths = np.diff(run_offsets(block_of_word, is_covered))
    return is_template_block[block_of_word] | is_covered & np.repeat(
        span_lengths >= length, span_lengths
    )


def _filter_to_article_core(stream: _TokenStream, kept: np.ndarray) -> np.ndarray:
    """Return the ``kept`` word mask without the non-core blocks that the markup separates from the article.

    The core is the innermost element containing the title and most of the other remaining words.
    The article extends outward to any text, however short, with a prose layout or one used in the core.
    Only links, other stories, and bare text beyond that extent are dropped.
    """
    layouts = stream.blocks.field("layout").to_numpy()
    closeness = stream.blocks.field("closeness").to_numpy()
    word_counts = np.diff(lengths_to_offsets(kept)[stream.words.offsets])
    in_article = np.ones(len(word_counts), bool)
    for start, end in pairwise(lengths_to_offsets(stream.block_counts)):
        nearest_first = start + np.argsort(-closeness[start:end], kind="stable")
        if len(other_blocks := nearest_first[1:]):
            cumulative_words = np.cumsum(word_counts[other_blocks])
            core_boundary = other_blocks[
                np.searchsorted(cumulative_words, _ARTICLE_SHARE * cumulative_words[-1])
            ]
            depth = closeness[other_blocks]
            layout = layouts[other_blocks]
            has_words = word_counts[other_blocks] > 0
            in_core = depth >= closeness[core_boundary]
            is_eligible = layout != FOREIGN
            extends_article = (
                has_words
                & is_eligible
                & np.isin(layout, [PROSE, *layout[in_core & has_words]])
            )
            in_article[other_blocks] = in_core | is_eligible & (
                depth >= depth[extends_article].min(initial=closeness[core_boundary])
            )
    return kept & np.repeat(in_article, stream.words.counts)


def _join_blocks(stream: _TokenStream, kept: np.ndarray) -> list[str]:
    lines = stream.blocks.field("text").to_pylist()
    offsets = stream.words.offsets
    for block in np.flatnonzero(
        np.diff(lengths_to_offsets(kept)[offsets]) < stream.words.counts
    ):
        lines[block] = " ".join(
            compress(lines[block].split(" "), kept[offsets[block] : offsets[block + 1]])
        )
    return [
        "\n".join(filter(None, lines[start:end]))
        for start, end in pairwise(lengths_to_offsets(stream.block_counts))
    ]
