"""Benchmark contamination detection using a prefix-filtered set join.

Each sliding window of a benchmark item is a set of word shingles with their offsets. A document
span that contains enough of them must contain one of the window's few rarest shingles, called its
prefix. Only prefixes are joined to the corpus. Each candidate position where the window fits
within the document is then verified word by word.

Words are runs of digits, letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from tillhouse.llm.arrays import to_list_array, run_indices, to_struct_array
from tillhouse.llm.corpus import (
    Workspace,
    make_batched_udf,
    split_batches,
    with_row_key,
)
from tillhouse.llm.sieve import HashFilter, build_hash_filter
from tillhouse.llm.spans import merged_spans
from tillhouse.llm.words import ALPHANUMERIC, Words, hash_sequences
from tillhouse.operators.frames import (
    with_sql_columns,
    aggregate_scalar,
    aliased_exprs,
    project,
)
from tillhouse.operators.lookup import lookup_join

_WORD_PATTERN = r"r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_PROBES_SCHEMA = "n_words bigint, probes array<struct<shingle bigint, position bigint, lead bigint, excerpt string>>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where the fraction of its shingles found at their expected offsets is at least
    ``containment``. A value of 1 requires a word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "A shingle must fit into a window, and the containment must be in (0, 1]."
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, merged ``hit_spans`` (word offsets) and sorted matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items and documents without words never
    match. Item ids are deduplicated; an item with a null id produces hits but is not listed.
    """
    with Workspace(documents.sparkSession) as workspace:
        windows = workspace.save(_build_windows(benchmark, config))
        word_counts, hits = _find_occurrences(
            with_row_key(documents), windows, config, workspace
        )
        spans = (
            merged_spans(hits)
            .groupBy("key")
            .agg(*aliased_exprs(spans="sort_array(collect_list(struct(first, end)))"))
        )
        matched_windows = lookup_join(
            hits.select("key", "passage").distinct(), windows, ["passage"], "inner"
        )
        items = matched_windows.groupBy("key").agg(
            *aliased_exprs(items="sort_array(collect_set(item_id))")
        )
        report = word_counts.join(spans, "key", "left").join(items, "key", "left")
        return workspace.keep(
            project(
                report,
                "doc_id",
                "n_words",
                hit_spans="nvl(spans, array())",
                item_ids="nvl(items, array())",
            )
        )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark window, preserving all columns. Duplicate rows are kept or dropped together."""
    rows = with_row_key(documents)
    with Workspace(documents.sparkSession) as workspace:
        _, hits = _find_occurrences(
            rows, _build_windows(benchmark, config), config, workspace
        )
        return rows.join(
            workspace.keep(hits.select("key").distinct()), "key", "left_anti"
        ).select("row.*")


def _build_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct sliding windows as space-separated ``passage`` strings."""
    lowercase_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    items = project(
        benchmark,
        "item_id",
        words=f"regexp_extract_all({lowercase_expr}, {_WORD_PATTERN}, 0)",
    ).filter("size(words) > 0")
    window_size = config.window_words
    window_starts = with_sql_columns(
        items,
        start=f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1)))",
    )
    return project(
        window_starts,
        "item_id",
        passage=f"array_join(slice(words, start, {window_size}), ' ')",
    ).distinct()


def _find_occurrences(
    rows: DataFrame, windows: DataFrame, config: MatchConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of each document and the span of every passage match."""
    shingles = workspace.save(_window_shingles(windows, config))
    widths = aggregate_scalar(shingles, "collect_set(width)") or [config.shingle_words]
    frequencies = _corpus_frequencies(
        rows, build_hash_filter(shingles, "shingle"), widths
    )
    rank_expr = "row_number() OVER (PARTITION BY passage ORDER BY frequency NULLS FIRST, shingle, offset)"
    ranked = with_sql_columns(
        lookup_join(shingles, frequencies, ["shingle"]), rank=rank_expr
    )
    prefixes = workspace.save(
        ranked.filter("rank <= held - needed + 1 AND frequency > 0")
    )

    prefix_filter = build_hash_filter(prefixes, "shingle")
    probe_udf = make_batched_udf(
        lambda texts: _build_probes(texts, prefix_filter, widths, config),
        _PROBES_SCHEMA,
    )
    probed = workspace.save(
        rows.select("key", "doc_id", probe_udf("text").alias("found")).select(
            "key", "doc_id", "found.*"
        )
    )
    candidates = probed.selectExpr("key", "n_words", "inline(probes)").join(
        prefixes, "shingle"
    )
    in_bounds = candidates.filter(
        "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
    )
    compared = with_sql_columns(
        in_bounds,
        first="position - offset",
        end="position - offset + length",
        same=f"""zip_with(split(passage, ' '),
                          slice(regexp_extract_all(excerpt, {_WORD_PATTERN}, 0), int(lead - offset + 1), length),
                          (expected, found) -> expected = found)""",
    )
    match_count_expr = (
        "size(filter(sequence(1, held), start -> array_min(slice(same, start, width))))"
    )
    hits = compared.filter(f"{match_count_expr} >= needed").select(
        "key", "passage", "first", "end"
    )
    return probed.drop("probes"), workspace.save(hits)


def _window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each passage into shingle hashes with their offsets.

    A passage of ``length`` words has ``held`` shingles of ``width`` words, of which ``needed`` must match.
    """
    shingle_udf = make_batched_udf(
        lambda passages: to_list_array(
            *Words(passages, ALPHANUMERIC).shingles(config.shingle_words)
        ),
        "array<bigint>",
    )
    passages = project(
        windows.select("passage").distinct(),
        "passage",
        length="size(split(passage, ' '))",
        width=f"least(length, {config.shingle_words})",
        held="length - width + 1",
        needed=f"ceil(held * {config.containment})",
    )
    return passages.select(
        "*", posexplode_outer(shingle_udf("passage")).alias("offset", "shingle")
    )


def _filter_shingles(
    words: Words, hash_filter: HashFilter, widths: list[int]
) -> np.ndarray:
    """Return the shingles that pass the filter as a 4 x N array of text index, start word index, width and hash."""
    candidates = []
    for width in widths:
        starts, counts = words.windows(width)
        hashes = hash_sequences(words.hashes, starts, starts + width)
        selected = np.flatnonzero(hash_filter(hashes))
        candidates.append(
            [
                run_indices(counts)[selected],
                starts[selected],
                np.full(len(selected), width),
                hashes[selected],
            ]
        )
    return np.hstack(candidates)


def _corpus_frequencies(
    rows: DataFrame, hash_filter: HashFilter, widths: list[int]
) -> DataFrame:
    def count_shingles(batches):
        for batch in split_batches(batches):
            *_, hashes = _filter_shingles(
                Words(batch["text"], ALPHANUMERIC), hash_filter, widths
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
            )

    counts = rows.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    return counts.groupBy("shingle").agg(*aliased_exprs(frequency="sum(count)"))


def _build_probes(
    texts: pa.Array, prefix_filter: HashFilter, widths: list[int], config: MatchConfig
) -> pa.Array:
    """Return each text's word count and candidate prefix shingles.

    Each shingle has an excerpt that starts ``lead`` words before it and covers every window containing it.
    """
    words = Words(texts, ALPHANUMERIC)
    candidates = _filter_shingles(words, prefix_filter, widths)
    text_idx, starts, width, hashes = candidates[
        :, np.argsort(candidates[0], kind="stable")
    ]
    context_words = np.where(
        width == config.shingle_words, config.window_words - width, 0
    )
    position = starts - words.offsets[text_idx]
    lead = np.minimum(position, context_words)
    excerpts = words.excerpts(
        starts - lead,
        np.minimum(starts + width + context_words, words.offsets[text_idx + 1]),
    )
    probes = to_struct_array(
        shingle=hashes, position=position, lead=lead, excerpt=excerpts
    )
    return to_struct_array(
        n_words=words.counts,
        probes=to_list_array(probes, np.bincount(text_idx, minlength=len(texts))),
    )
