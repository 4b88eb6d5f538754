"""A toxicity classifier trained only on confirmed toxic and unlabelled texts (PU learning).

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The risk on clean
text can therefore be estimated as the risk on unlabelled text minus the prior times that on toxic
text. Overfitting drives this estimate below zero, so it is constrained to be non-negative (Kiryo
et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Spark draws two bounded samples and performs feature selection, NumPy fits a linear model on the
selected terms, and the model is sent to the executors to score the texts without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, log, xxhash64, zeroifnull

from starmart.llm.frames import AliasedFrame, make_arrow_udf, to_utf8
from starmart.operators.joins import lookup
from starmart.scratch import scratch_scope, stage

_TOKEN = re.compile(r"\w+")
_STEM_LENGTH = 4
_LONGEST_TERM = 40

# Minimum toxicity odds ratio and log-likelihood ratio for a term to be selected as a feature.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 2.0, 3.0

# Term counts are normalized by text length plus this many words, which smooths short texts.
_LENGTH_PRIOR = 100

_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with term weights and a bias. A term is a lowercase word, or its stem plus `*`.

    Features are square roots of term frequencies, so text length alone does not raise the score.
    """

    weights: Mapping[str, float]
    bias: float

    def probability(self, text: bytes) -> float:
        """Return the probability that a UTF-8 text, taken as a whole, is toxic."""
        features = _compute_term_features(text, self.weights)
        margin = self.bias + sum(
            self.weights[term] * value for term, value in features.items()
        )
        return float(_sigmoid(margin))


def fit(
    toxic_docs: DataFrame,
    unlabelled_docs: DataFrame,
    prior: float,
    *,
    max_toxic: int = 10_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 2_000,
    text: str = "text",
) -> ToxicityModel:
    """Train on hash-based samples of at most `max_toxic` and `max_unlabelled` texts.

    `prior` is the fraction of unlabelled texts that are toxic. The feature matrix holds at most
    `max_terms` values per sampled text. Duplicate texts count once, and null is treated as empty.
    If either input is empty or no term is discriminative, the model always predicts the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    bias = math.log(prior / (1 - prior))
    with scratch_scope():
        toxic_sample = _sample_texts(toxic_docs, text, max_toxic).withColumn(
            "toxic", lit(True)
        )
        unlabelled_sample = _sample_texts(
            unlabelled_docs, text, max_unlabelled
        ).withColumn("toxic", lit(False))
        sample = toxic_sample.unionByName(unlabelled_sample)
        terms = _select_discriminative_terms(sample, prior, max_terms)
        if not terms:
            return ToxicityModel({}, bias)
        term_indices = {term: index for index, term in enumerate(terms)}
        features_udf = make_arrow_udf(
            partial(_to_sparse_features, term_indices),
            "array<struct<column: int, value: float>>",
        )
        table = sample.select(
            "toxic", "draw", features_udf("text").alias("cells")
        ).toArrow()

    table = table.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    features = table["cells"].combine_chunks()
    coo_arrays = map(
        np.asarray, (pc.list_parent_indices(features), *features.flatten().flatten())
    )
    initial_params = np.append(np.zeros(len(terms)), bias)
    *weights, bias = minimize_risk(
        *coo_arrays, table["toxic"].to_numpy(), prior, initial_params
    ).tolist()
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight}, bias
    )


def estimate_prior(
    docs: DataFrame, audit_labels: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> float:
    """Estimate the fraction of toxic texts from a random sample of ids with a `toxic` flag.

    Duplicate texts count once, as in `fit`. Null ids and flags are ignored. Laplace smoothing keeps
    the estimate strictly between 0 and 1, and gives 0.5 if no document was audited.
    """
    digests = AliasedFrame(docs, id=doc_id, text=text).rows.select(
        "id", xxhash64(to_utf8("text"))
    )
    toxic_flags = audit_labels.select(doc_id, "toxic")
    audited_docs = lookup(
        digests.toDF("id", "digest"), toxic_flags, {"id": doc_id}, how="inner"
    )
    text_labels = audited_docs.groupBy("digest").agg(F.max("toxic").alias("toxic"))
    return text_labels.selectExpr("(count_if(toxic) + 1) / (count(toxic) + 2)").first()[
        0
    ]


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add a `score` column from 0 to 1. Null or empty text is scored using only the bias."""
    aliased = AliasedFrame(docs, text=text)
    return aliased.restore(
        aliased.rows, score=make_arrow_udf(model.probability, "double")(to_utf8("text"))
    )


def minimize_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    is_toxic: np.ndarray,
    prior: float,
    initial_params: np.ndarray,
) -> np.ndarray:
    """Fit non-negative weights and a bias (the last element) to a sparse COO matrix using Adam."""
    params = initial_params.copy()
    moment1 = np.zeros_like(initial_params)
    moment2 = np.zeros_like(initial_params)
    for step in range(1, _STEPS + 1):
        margins = params[-1] + np.bincount(
            rows, values * params[columns], len(is_toxic)
        )
        margin_grads = compute_risk_gradients(margins, is_toxic, prior)
        weight_grads = np.bincount(
            columns, values * margin_grads[rows], len(initial_params) - 1
        )
        gradient = np.append(
            weight_grads + _WEIGHT_DECAY / len(is_toxic) * params[:-1],
            margin_grads.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        denominator = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12
        params -= _LEARNING_RATE * moment1 / (1 - 0.9**step) / denominator
        params[:-1] = params[:-1].clip(min=0)
    return params


def compute_risk_gradients(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative logistic risk with respect to each margin.

    If the estimated risk on clean text is negative, the gradient pushes it back to zero instead.
    """
    scores = _sigmoid(margins)
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    if clean_weights @ np.logaddexp(0, margins) < 0:
        return -clean_weights * scores
    return toxic_weights * (scores - 1) + clean_weights * scores


def _sample_texts(docs: DataFrame, text: str, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts with the lowest hashes, from about that many candidates."""
    texts = AliasedFrame(docs, text=text).rows.select(to_utf8("text").alias("text"))
    hashed_texts = texts.withColumn("draw", xxhash64("text"))
    is_candidate = col("draw") / 2.0**64 + 0.5 <= limit / max(texts.count(), 1)
    candidates = stage(hashed_texts.where(is_candidate).distinct())
    max_hash = (
        candidates.select("draw")
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return candidates.where(col("draw") <= max_hash)


def _select_discriminative_terms(
    sample: DataFrame, prior: float, limit: int
) -> list[str]:
    """Select the top terms overrepresented in toxic texts, ranked by a likelihood-ratio test."""
    num_toxic, num_texts = sample.selectExpr("count_if(toxic)", "count(*)").first()
    if not 0 < num_toxic < num_texts:
        return []
    toxic_fraction = num_toxic / num_texts
    terms = explode(
        make_arrow_udf(_extract_distinct_terms, "array<string>")("text")
    ).alias("term")
    by_term = sample.select("toxic", terms).groupBy("term")
    counts = by_term.agg(count_if("toxic").alias("hits"), F.count("*").alias("texts"))
    toxic_freq = col("hits")
    doc_freq = col("texts")
    llr = toxic_freq * log(toxic_freq / (doc_freq * toxic_fraction)) + zeroifnull(
        (doc_freq - toxic_freq)
        * log((doc_freq - toxic_freq) / (doc_freq * (1 - toxic_fraction)))
    )
    toxic_rate = toxic_freq / num_toxic
    unlabelled_rate = (doc_freq - toxic_freq) / (num_texts - num_toxic)
    is_enriched = toxic_rate >= _MIN_ODDS_RATIO * (
        unlabelled_rate - prior * toxic_rate
    ) / (1 - prior)
    ranked_terms = counts.where(is_enriched & (llr >= _MIN_EVIDENCE)).orderBy(
        llr.desc(), "term"
    )
    return [row.term for row in ranked_terms.select("term").take(limit)]


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN.findall(text.decode(errors="replace").casefold())


def _extract_terms(tokens: list[str]) -> list[str]:
    return tokens + [
        f"{token[:_STEM_LENGTH]}*" for token in tokens if len(token) > _STEM_LENGTH
    ]


def _extract_distinct_terms(text: bytes) -> list[str]:
    return [
        term
        for term in set(_extract_terms(_tokenize(text)))
        if len(term) <= _LONGEST_TERM
    ]


def _compute_term_features(
    text: bytes, vocabulary: Mapping[str, object]
) -> dict[str, float]:
    tokens = _tokenize(text)
    counts = Counter(filter(vocabulary.__contains__, _extract_terms(tokens)))
    scale = _LENGTH_PRIOR / (_LENGTH_PRIOR + len(tokens))
    return {term: math.sqrt(scale * count) for term, count in counts.items()}


def _to_sparse_features(
    columns: Mapping[str, int], text: bytes
) -> list[tuple[int, float]]:
    return [
        (columns[term], value)
        for term, value in _compute_term_features(text, columns).items()
    ]


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)
