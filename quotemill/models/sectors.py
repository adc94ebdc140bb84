"""Naive Bayes classifier that predicts a company's sector from the words in its name.

The model is a (word, sector, evidence) table joined to the tokenized names, so neither the vocabulary
nor the companies have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    nullif,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from quotemill.distributed.joins import join_lookup

# Smoothing pseudocount per word, distributed according to the sector priors, to limit the influence of rare words.
_PRIOR_PSEUDOCOUNT = 4.0
# Token added to every name. Its evidence is the sector's log prior, so out-of-vocabulary names still get a prediction.
_BIAS_TOKEN = ""
_HOLDOUT_MODULUS = 5


def _tokenize_name(column: str) -> Column:
    # Case folding letters such as sharp s (U+00DF) needs both lower() and upper(). Spark's optimizer drops the
    # inner call if they are directly nested.
    casefolded = upper(coalesce(lower(column), lit("")))
    return array_union(
        regexp_extract_all(casefolded, lit(r"[\p{L}\p{N}]++"), 0),
        array(lit(_BIAS_TOKEN)),
    )


def fit_word_evidence(labelled: DataFrame) -> DataFrame:
    """Compute the log `evidence` for each observed (word, sector) pair from the `name` and `sector` columns.

    Evidence is scaled by 1e6 and stored as an integer, so its sums do not depend on summation order.
    """
    priors = labelled.groupBy("sector").agg(
        (count("*") / max(labelled.count(), 1)).alias("prior")
    )
    word_counts = (
        labelled.select("sector", explode(_tokenize_name("name")).alias("word"))
        .groupBy("word", "sector")
        .count()
    )
    evidence = when(col("word") == _BIAS_TOKEN, log("prior")).otherwise(
        log1p(col("count") / (col("prior") * _PRIOR_PSEUDOCOUNT))
    )
    with_priors = join_lookup(word_counts, priors, ["sector"])
    return with_priors.select(
        "word", "sector", (evidence * 1e6).cast("long").alias("evidence")
    )


def predict_sector(companies: DataFrame) -> DataFrame:
    """Return each company with its `role` (train, test or unlabelled), known sector and predicted sector."""
    known_sector = nullif("sector", lit(""))
    is_holdout = (col("ticker") != "") & (F.ascii("ticker") % _HOLDOUT_MODULUS == 0)
    role = (
        when(known_sector.isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    evidence = fit_word_evidence(companies.filter(role == "train"))

    company_key = ["ticker", "role", "known_sector"]
    words = companies.select(
        "ticker", role, known_sector, explode(_tokenize_name("name"))
    ).toDF(*company_key, "word")
    with_evidence = join_lookup(words, evidence, ["word"], "left")
    scores = with_evidence.groupBy(*company_key, "sector").agg(
        F.sum("evidence").alias("score")
    )
    top_prediction = F.min(when(isnotnull("sector"), struct(-col("score"), "sector")))
    return scores.groupBy(*company_key).agg(
        top_prediction["sector"].alias("predicted_sector")
    )
