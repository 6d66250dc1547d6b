"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted globally by ascending frequency. If two sets share ``a`` shingles, their
prefixes of length ``size - a + m`` share at least ``m``. A larger ``m`` joins more postings but
leaves fewer candidates to verify, so ``m`` is chosen per document by estimated cost (following
Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). A candidate pair must satisfy the
smaller of its two ``m`` values.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the
shingle width forms a single shingle. A null or blank text has an empty set and never matches.
Shingles are compared by 56-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tillhouse.llm.corpus import Workspace, with_row_key
from tillhouse.llm.shingle_sets import build_candidate_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import with_sql_columns, aliased_exprs, project
from tillhouse.operators.lookup import lookup_join

_POSTINGS_PER_TILE = 256


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Repeated rows are treated like any other duplicates. ``component_id`` is null only if every id in the group is null.
    """
    rows = with_row_key(documents)
    groups = _assign_components(rows, threshold, shingle_words).join(
        rows.select("key", "doc_id"), "key"
    )
    groups_with_ids = lookup_join(
        groups, project(rows, root="key", component_id="doc_id"), ["root"]
    )
    return project(
        groups_with_ids, "doc_id", n_shingles="size", component_id="component_id"
    )


def remove_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the first row by id in each near-duplicate group, with all columns. Rows without words are always kept."""
    rows = with_row_key(documents)
    duplicates = _assign_components(rows, threshold, shingle_words).filter(
        "key <> root"
    )
    return rows.join(duplicates, "key", "left_anti").select("row.*")


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their representatives.

    Each set is represented by its first document. The first DataFrame has ``left_id``, ``right_id``
    and ``jaccard`` for pairs of representatives. The second has each row's ``doc_id`` and
    ``representative_id``. Unlike grouping, this can produce O(n^2) rows for n near-duplicates.
    """
    rows = with_row_key(documents)

    def with_doc_id(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
        return lookup_join(
            df, project(rows, **{key_column: "key", id_column: "doc_id"}), [key_column]
        )

    edges, members = _build_similarity_graph(rows, threshold, shingle_words)
    pairs = with_doc_id(
        with_doc_id(edges, "low", "left_id"), "high", "right_id"
    ).select("left_id", "right_id", "jaccard")
    return pairs, with_doc_id(members, "root", "representative_id").drop("root")


def count_similar_documents(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly similar to it.

    Rows with identical shingle sets are included in the count without enumerating their pairs.
    Distinct sets cost as much as in :func:`find_similar_pairs`.
    """
    edges, members = _build_similarity_graph(
        with_row_key(documents), threshold, shingle_words
    )
    member_counts = members.groupBy("root").count()
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (root, partner)"
    )
    neighbours = lookup_join(
        symmetric_edges,
        member_counts.withColumnRenamed("root", "partner"),
        ["partner"],
        "inner",
    )
    edge_counts = neighbours.select("root", "count").union(
        project(member_counts, "root", count="count - 1")
    )
    return lookup_join(
        members,
        edge_counts.groupBy("root").agg(*aliased_exprs(n_links="sum(count)")),
        ["root"],
    ).drop("root")


def _build_similarity_graph(
    rows: DataFrame, threshold: float, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct sets, and each row's ``doc_id`` with its representative's key as ``root``."""
    with Workspace(rows.sparkSession) as workspace:
        prefix_join = _PrefixJoin(rows, threshold, shingle_words, workspace)
        edges = workspace.keep(
            prefix_join.links_between_parts(
                with_sql_columns(prefix_join.postings, part="key")
            )
        )
        return edges, workspace.keep(
            _remap_roots(project(rows, "doc_id", root="key"), prefix_join.copies)
        )


def _assign_components(
    rows: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the shingle set ``size`` and connected component ``root`` for each ``key``.

    The first pass compares sets only with each token's leader, the most typical set containing it.
    This merges a cluster of near-duplicates into one component in linear time. The full join then
    skips pairs within a component, since they cannot change connectivity.
    """
    with Workspace(rows.sparkSession) as workspace:
        prefix_join = _PrefixJoin(rows, threshold, shingle_words, workspace)
        initial_components = connected_components(
            prefix_join.links_to_leaders().select("high", "low"), workspace
        )
        sets = _remap_roots(
            with_sql_columns(prefix_join.sets, root="key"), initial_components
        ).withColumnRenamed("root", "part")
        cross_edges = prefix_join.links_between_parts(_build_postings(sets))
        merged_components = connected_components(
            project(cross_edges, high="high_part", low="low_part"), workspace
        )
        groups = with_sql_columns(prefix_join.sizes, root="key")
        for root_mapping in (prefix_join.copies, initial_components, merged_components):
            groups = _remap_roots(groups, root_mapping)
        return workspace.keep(groups)


class _PrefixJoin:
    """Prefix-filtered join over a corpus's distinct shingle sets, with two candidate generation strategies."""

    def __init__(
        self,
        rows: DataFrame,
        threshold: float,
        shingle_words: int,
        workspace: Workspace,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs at least one word."
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._share = ratio / (1 + ratio)
        self._space = workspace
        self.sizes, sets = build_candidate_sets(rows, shingle_words, ratio, workspace)
        representatives = (
            sets.groupBy("digest")
            .agg(*aliased_exprs(root="min(key)", copies="count(*)"))
            .filter("copies > 1")
        )
        duplicates = lookup_join(
            project(sets, "digest", node="key"), representatives, ["digest"], "inner"
        ).filter("node <> root")
        self.copies = workspace.save(duplicates.select("node", "root"))
        self.sets = workspace.save(
            sets.drop("digest").join(
                project(self.copies, key="node"), "key", "left_anti"
            )
        )
        self.postings = _build_postings(self.sets)

    def links_to_leaders(self) -> DataFrame:
        """Return similarity edges between each set and the leaders of its prefix tokens.

        A token's leader is the set in its posting list with the smallest fraction of rarer tokens.
        """
        postings = project(
            self.postings, "token", x="struct(key, key AS part, size, tail, matches)"
        )
        leaders = postings.groupBy("token").agg(
            *aliased_exprs(y="min_by(x, struct(-x.tail / x.size, x.key))", n="count(*)")
        )
        return self._links(
            lookup_join(postings, leaders.filter("n > 1"), ["token"], "inner").filter(
                "x.key <> y.key"
            )
        )

    def links_between_parts(self, postings: DataFrame) -> DataFrame:
        """Return all similarity edges between sets in different components (``part``).

        Postings in the same component as the token's leader are never joined to each other. Long
        posting lists are salted into tiles to avoid skew, so no task processes an entire list.
        """
        token_aggs = aliased_exprs(
            home="min_by(part, struct(-tail / size, key))",
            mixed="min(part) < max(part)",
            smallest="min(size)",
            tiles=f"ceil(count(*) / {_POSTINGS_PER_TILE})",
        )
        with_stats = lookup_join(
            postings,
            postings.groupBy("token").agg(*token_aggs).filter("mixed"),
            ["token"],
            "inner",
        )
        pruned = with_stats.filter(
            f"tail + matches > {self._overlap('size', 'smallest')}"
        )
        candidate_postings = self._space.save(
            project(
                pruned,
                "token",
                "tiles",
                at_home="part = home",
                x="struct(key, part, size, tail, matches)",
            )
        )
        replicated = project(
            candidate_postings.filter("NOT at_home"),
            "token",
            "x",
            tile="explode(sequence(0, tiles - 1))",
        )
        salted = project(
            candidate_postings,
            "token",
            "at_home",
            y="x",
            tile="pmod(xxhash64(x.key), tiles)",
        )
        posting_pairs = replicated.join(salted, ["token", "tile"])
        return self._links(
            posting_pairs.filter("x.part <> y.part AND (at_home OR x.key > y.key)")
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Build a SQL expression for the minimum overlap at which sets of these sizes meet the threshold."""
        numerator, denominator = self._share.as_integer_ratio()
        return f"(({numerator} * ({size} + {other_size}) + {denominator - 1}) DIV {denominator})"

    def _links(self, posting_pairs: DataFrame) -> DataFrame:
        """Select the pairs ``x``, ``y`` that share enough prefix tokens, then verify their exact overlap."""
        token_matches = project(
            posting_pairs,
            high="greatest(x.key, y.key)",
            low="least(x.key, y.key)",
            high_part="greatest(x.part, y.part)",
            low_part="least(x.part, y.part)",
            sizes="x.size + y.size",
            needed=self._overlap("x.size", "y.size"),
            matches="least(x.matches, y.matches)",
            tail="least(x.tail, y.tail)",
        )
        prefix_matches = token_matches.filter("tail + matches > needed").drop("tail")
        candidates = (
            prefix_matches.groupBy(*prefix_matches.columns)
            .count()
            .filter("count >= matches")
        )
        for side in ("high", "low"):
            tokens = project(self.sets, **{side: "key", f"{side}_tokens": "tokens"})
            candidates = lookup_join(candidates, tokens, [side], "inner")
        verified = with_sql_columns(
            candidates, shared="size(array_intersect(high_tokens, low_tokens))"
        ).filter("shared >= needed")
        return project(
            verified,
            "high",
            "low",
            "high_part",
            "low_part",
            jaccard="shared / (sizes - shared)",
        )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per prefix token; ``tail`` counts its remaining tokens, including this one."""
    prefixes = with_sql_columns(
        sets, held="size(tokens)", tokens="slice(tokens, 1, int(prefix_length))"
    )
    postings = prefixes.select("*", posexplode("tokens").alias("place", "token"))
    return with_sql_columns(postings, tail="held - place").drop(
        "tokens", "prefix_length", "held", "place"
    )


def _remap_roots(rows: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Remap each row's ``root`` through a node-to-root mapping, leaving unmapped values unchanged."""
    joined = lookup_join(
        rows, project(root_mapping, root="node", onward="root"), ["root"]
    )
    return with_sql_columns(joined, root="coalesce(onward, root)").drop("onward")
