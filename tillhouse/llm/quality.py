"""Score text quality with a small set of interpretable rules over text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tillhouse.llm.corpus import as_numpy, make_batched_udf
from tillhouse.llm.rule_ensemble import RuleEnsemble
from tillhouse.llm.text_statistics import STATISTICS, text_statistics
from tillhouse.operators.frames import aliased_exprs


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a quality classifier on ``labels`` (``doc_id``, and ``quality`` 0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash, and only their statistics
    are collected to the driver. Multiple labels for an id are resolved by majority vote, and ties
    are dropped; null ids and labels are ignored. An id with multiple texts counts once.
    """
    valid_labels = labels.filter("quality IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(*aliased_exprs(approval="avg(quality)"))
        .filter("approval <> 0.5")
    )
    sample = votes.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = texts.select(
        "doc_id", "approval", quality_features("text").alias("statistics")
    )
    examples = features.groupBy("doc_id", "approval").agg(
        *aliased_exprs(statistics="min(statistics)")
    )
    ids, mean_labels, *columns = as_numpy(
        examples.select("doc_id", "approval", "statistics.*")
    )
    order = ids.argsort()
    return RuleEnsemble.fit(
        {name: values[order] for name, values in zip(STATISTICS, columns)},
        mean_labels[order].round(),
    )


def quality_features(text: Column | str) -> Column:
    """Return a struct column of the text statistics that the rules use as features."""
    return make_batched_udf(
        text_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def quality_score(text: Column | str, rules: RuleEnsemble) -> Column:
    """Return the probability that a text is high quality, based on the text alone. Null is scored as empty text."""
    return rules.probability(quality_features(text))


def remove_low_quality(
    documents: DataFrame, rules: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows scoring at least ``min_score``. Preserves all columns and does not shuffle."""
    return documents.filter(quality_score("text", rules) >= min_score)
