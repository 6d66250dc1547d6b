"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the source directory,
which also contains ``labels`` and ``benchmark``. All stages except the last preserve their input
columns. Every row is treated as a document, even with a null or duplicate id; null text is treated
as an empty string; and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillhouse.llm.corpus import Workspace
from tillhouse.llm.decontamination import remove_contaminated
from tillhouse.llm.jaccard_join import remove_near_duplicates
from tillhouse.llm.quality import fit_quality_rules, remove_low_quality
from tillhouse.llm.queries import PIECE_MODEL, in_fold, read_table
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.sentence_pieces import SentencePieceModel
from tillhouse.llm.stages import run_stages
from tillhouse.llm.word_encoding import resolve_tokenizer_path
from tillhouse.session import session_builder


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Filter out low-quality documents. Holds out a third of the labels, and keeps all rows if there are no labels."""
    train_labels = read_table(spark, source_dir, "labels").filter(~in_fold(1, 3))
    return remove_low_quality(docs, fit_quality_rules(docs, train_labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, including fully identical rows."""
    return remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document, drop rows that lose all their words, and recompute ``n_chars``."""
    deduplicated_df = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and return ``doc_id``, the token ``ids`` and ``n_tokens``."""
    token_ids = SentencePieceModel.load(resolve_tokenizer_path(PIECE_MODEL)).encode(
        "text"
    )
    return docs.select("doc_id", token_ids.alias("ids")).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, source_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.save_bulk(stage(spark, docs, source_dir))
        return Workspace(spark).save_bulk(final_stage(spark, docs, source_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's result to the output directory, skipping completed stages, and print the token ids path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents, labels and benchmark, as Parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results, which every executor can reach",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = session_builder("tillhouse corpus").getOrCreate()
    print(
        run_stages(spark, STAGES, args.source, args.output, ["labels", "benchmark"])[
            -1
        ].path
    )


if __name__ == "__main__":
    main()
