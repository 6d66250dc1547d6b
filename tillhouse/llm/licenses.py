"""License text detection using n-gram diagonal voting.

Each document's word n-grams are joined to the template n-grams. A match votes for its diagonal:
its position in the document minus its position in the template. An exact copy puts all its votes
on one diagonal, while insertions and deletions spread them over adjacent diagonals. An edit only
affects the n-grams that overlap it, which gives a lower bound on the votes for a true match.
Bands of diagonals that reach this bound are verified by edit distance.

Words are runs of digits, letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, posexplode_outer
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import to_list_array, run_indices, concat_ranges
from tillhouse.llm.corpus import (
    Workspace,
    make_batched_udf,
    split_batches,
    with_row_key,
)
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.llm.sieve import join_document_text
from tillhouse.llm.words import ALPHANUMERIC, Words
from tillhouse.operators.frames import with_sql_columns, aliased_exprs

_MOST_BROADCAST_GRAMS = 1_000_000
_MATCH_TYPE = pa.struct(
    {
        "first": pa.int64(),
        "end": pa.int64(),
        "template": pa.int64(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)
_MATCHES_SCHEMA = pa.schema({"key": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def find_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, sorted by position in the text.

    Each match has a word span, a ``template`` index, a ``label`` and a ``similarity``, defined as
    1 minus the edits per template word. Overlapping matches of the same template are resolved by
    lowest edit distance, then earliest start. A null text has no words or matches.
    """
    rows = with_row_key(documents)
    template_words = Words(
        pa.array([template.text for template in templates], pa.string()), ALPHANUMERIC
    )
    edits = np.floor(
        template_words.counts * np.array([template.tolerance for template in templates])
    ).astype(np.int64)
    if (template_words.counts < gram_words * (edits + 1)).any():
        raise ValueError(
            f"Every template must keep {gram_words} words in a row, wherever its edits fall."
        )
    with Workspace(rows.sparkSession) as workspace:
        bands = workspace.save(
            _find_candidate_bands(rows, template_words, edits, gram_words)
        )
        verified = join_document_text(bands, rows).mapInArrow(
            lambda batches: _verify_candidates(
                batches, templates, template_words, edits
            ),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
        matches = workspace.keep(verified)
    word_count_udf = make_batched_udf(
        lambda texts: pa.array(Words(texts, ALPHANUMERIC, fold_case=False).counts),
        "bigint",
    )
    word_counts = rows.select("key", "doc_id", word_count_udf("text").alias("n_words"))
    return with_sql_columns(
        word_counts.join(matches, "key", "left"), matches="coalesce(matches, array())"
    ).drop("key")


def _find_candidate_bands(
    rows: DataFrame, template_words: Words, edits: np.ndarray, gram_words: int
) -> DataFrame:
    """Return each ``key``'s diagonal ``bands`` with enough votes to contain a match, omitting keys that have none."""
    hashes, counts = template_words.shingles(gram_words)
    template_idx = run_indices(counts)
    thresholds = {
        "edits": edits[template_idx],
        "needed": (counts - gram_words * edits)[template_idx],
    }
    template_ngrams = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "gram": hashes,
                "template": template_idx,
                "offset": concat_ranges(0, counts),
                **thresholds,
            }
        )
    )
    if len(hashes) <= _MOST_BROADCAST_GRAMS:
        template_ngrams = broadcast(template_ngrams)
    ngram_udf = make_batched_udf(
        lambda texts: to_list_array(*Words(texts, ALPHANUMERIC).shingles(gram_words)),
        "array<bigint>",
    )
    doc_ngrams = rows.select(
        "key", posexplode_outer(ngram_udf("text")).alias("position", "gram")
    )
    votes = with_sql_columns(
        doc_ngrams.join(template_ngrams, "gram"), diagonal="position - offset"
    )
    diagonals = votes.groupBy("key", "template", *thresholds, "diagonal").count()
    diagonal_window = "OVER (PARTITION BY key, template ORDER BY diagonal)"
    with_gap_flags = with_sql_columns(
        diagonals, after_gap=f"diagonal - lag(diagonal) {diagonal_window} > edits"
    )
    bands = (
        with_sql_columns(with_gap_flags, band=f"count_if(after_gap) {diagonal_window}")
        .groupBy("key", "template", "needed", "band")
        .agg(
            *aliased_exprs(
                votes="sum(count)", lowest="min(diagonal)", highest="max(diagonal)"
            )
        )
    )
    candidates = bands.where("votes >= needed")
    return candidates.groupBy("key").agg(
        *aliased_exprs(bands="collect_list(struct(template, lowest, highest))")
    )


def _verify_candidates(
    batches, templates: Sequence[Template], template_words: Words, edits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    patterns = np.split(template_words.hashes, template_words.offsets[1:-1])

    def find_band_matches(
        text: np.ndarray, template: int, lowest: int, highest: int
    ) -> Iterator[tuple]:
        pattern = patterns[template]
        max_edits = edits[template]
        start = max(lowest - max_edits, 0)
        stop = highest + len(pattern) + max_edits
        for match_start, match_end, distance in find_approximate_matches(
            pattern, text[start:stop], max_edits
        ):
            yield start + match_start, start + match_end, template, templates[
                template
            ].label, 1 - distance / len(pattern)

    for batch in split_batches(batches):
        words = Words(batch["text"], ALPHANUMERIC)
        texts = np.split(words.hashes, words.offsets[1:-1])
        batch_matches = [
            sorted(
                {match for band in bands for match in find_band_matches(text, **band)}
            )
            for text, bands in zip(texts, batch["bands"].to_pylist())
        ]
        yield pa.record_batch([batch["key"], batch_matches], _MATCHES_SCHEMA)


def find_approximate_matches(
    pattern: np.ndarray, text: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and edit distance of the best non-overlapping word spans within ``max_edits`` edits."""
    # Each DP cell packs the best alignment ending there as ``distance * edit_cost + start``.
    edit_cost = len(text) + 1
    positions = np.arange(len(text) + 1)
    dp_row = positions
    for word in pattern:
        next_row = dp_row + edit_cost
        np.minimum(
            next_row[1:], dp_row[:-1] + edit_cost * (text != word), out=next_row[1:]
        )
        dp_row = (
            np.minimum.accumulate(next_row - edit_cost * positions)
            + edit_cost * positions
        )
    distances, starts = np.divmod(dp_row, edit_cost)
    covered = np.zeros(len(text), bool)
    for end in sorted(
        np.flatnonzero(distances <= max_edits), key=lambda end: (dp_row[end], -end)
    ):
        if not covered[starts[end] : end].any():
            covered[starts[end] : end] = True
            yield starts[end], end, distances[end]
