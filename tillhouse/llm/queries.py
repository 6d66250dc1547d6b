"""Queries that run the corpus operators with default settings on the tables in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.llm.byte_pair_encoding import BytePairModel
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.language import UNDETERMINED, fit_dictionaries, identify_language
from tillhouse.llm.license_templates import MENTION_TEMPLATES
from tillhouse.llm.licenses import find_licenses
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.quality import fit_quality_rules, quality_score
from tillhouse.llm.repeated_passages import report_passage_removals
from tillhouse.llm.sentence_pieces import SentencePieceModel
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.word_encoding import resolve_tokenizer_path
from tillhouse.operators.frames import project
from tillhouse.sources.staging import table_path
from tillhouse.storage.scratch import new_work_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return expr(f"crc32(CAST(doc_id AS string)) % {num_folds} <=> {fold}")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using rules trained without the labels of the ``held_out`` third."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    rules = fit_quality_rules(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", rules).alias("score"),
    )
    return project(scored, "*", predicted="int(score >= 0.5)")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids round-trip to the original text."""
    model = SentencePieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", model.encode_and_check("text").alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_tokens",
        "pieces.round_trip",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    path = new_work_folder(spark)
    model = BytePairModel.load(resolve_tokenizer_path(BYTE_PAIR_MODEL))
    write_tokens(
        read_table(spark, folder, "documents"), path, model.encode_batch, END_ID
    )
    digests = project(
        read_tokens(spark, path),
        "doc_id",
        "start",
        n_tokens="length(ids) DIV 4",
        ids_crc32="crc32(ids)",
    )
    # With only four numbers per document, repartition to avoid writing a tiny file per decoding task.
    return digests.repartition(spark.sparkContext.defaultParallelism)


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing passages of 50 or more words that occur in an earlier document."""
    return report_passage_removals(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing its host's template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_words"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results. Training excludes the ``held_out`` fifth."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    prediction = identify_language(
        "text", fit_dictionaries(documents.filter(~held_out))
    )
    return project(
        documents.select(
            "doc_id", held_out.alias("held_out"), prediction.alias("found")
        ),
        "doc_id",
        "held_out",
        lang_pred="found.closest",
        score="found.score",
        rejected=f"found.language = '{UNDETERMINED}'",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. The ``base`` columns cover one-line mentions; ``score`` is the highest similarity."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    license_matches = find_licenses(read_table(spark, folder, "documents"))
    return project(
        project(
            license_matches,
            "*",
            base=f"filter(matches, match -> match.template < {len(MENTION_TEMPLATES)})",
        ),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.first)",
        last_word="array_max(base.first)",
        base_labels=build_labels_expr("base"),
        labels=build_labels_expr("matches"),
        score="coalesce(array_max(matches.similarity), 0D)",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words fall in 10-grams shared with benchmark items, and which items match."""
    return project(
        find_contamination(
            read_table(spark, folder, "documents"),
            read_table(spark, folder, "benchmark"),
        ),
        "doc_id",
        "n_words",
        n_hit="aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.first)",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        contaminated="size(hit_spans) > 0",
    )
