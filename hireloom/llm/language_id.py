"""Language identification by the cross-entropy of character models, with calibrated rejection."""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import inf
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    percentile,
    rint,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hireloom.llm.arrays import decode_utf8
from hireloom.llm.corpus import let, map_texts, unpack_docs, to_utf8_bytes
from hireloom.llm.histogram_sort import long_array_literal
from hireloom.llm.kneser_ney import (
    CHUNK_BYTES,
    CharacterModel,
    compute_cross_entropies,
    fit_models,
)
from hireloom.operators.ordering import add_row_numbers
from hireloom.storage.scratch import spooled

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Hold out 10% of the texts for calibration, in languages with enough texts for both splits.
_IS_HELD_OUT = "pmod(lot, 10) = 0"
_MIN_TEXTS_PER_SPLIT = 3
_TEMPERATURES = [2.0**power for power in range(8)]

# Below this length, cross-entropy varies between texts more from sampling noise than from topic.
_NOISY_CHARS = 200

_SCORES_TYPE = pa.struct(
    [
        ("entropies", pa.list_(pa.float64())),
        ("chars", pa.int64()),
        ("has_letter", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """One character model per language, with calibration parameters from held-out texts.

    ``usual`` is each language's median cross-entropy, or infinity if unknown. A text's *excess* is
    its cross-entropy above that median, scaled down for short texts.
    """

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual: list[float]
    temperature: float = 1.0
    max_excess: float = inf

    def identify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Predict the language of each ``text``. Reads no other column and does not shuffle.

        These columns are added, replacing any existing columns of the same name:

        - ``lang_pred``: the language with the lowest cross-entropy, with ties broken by name;
        - ``cross_entropy``: the cross-entropy under that language, in bits per character;
        - ``score``: the calibrated probability of that language among the trained languages;
        - ``rejected``: true if the score is below ``min_score`` or the excess is above
          ``max_excess``, as it is for junk text and for languages not seen in training.

        A text that is null or has no letters is labelled ``und`` with score 0 and rejected. If no
        languages were trained, all other texts are also labelled ``und`` but are not rejected.
        """
        scored = docs.select(struct("*").alias("doc"), self._fit("text").alias("fit"))
        stats = col("fit")
        entropy = when(stats["has_letter"], array_min(stats["entropies"]))
        score = _posterior_probability(stats, entropy, self.temperature)
        is_rejected = (score < min_score) | (self._excess(stats) > self.max_excess)
        labels = lit([*self.languages, UNDETERMINED])
        return unpack_docs(
            scored,
            lang_pred=labels[coalesce(_best(stats), lit(len(self.languages)))],
            score=coalesce(score, lit(0.0)),
            cross_entropy=entropy,
            rejected=coalesce(is_rejected, ~stats["has_letter"]),
        )

    def calibrated(
        self, texts: DataFrame, reject_rate: float, min_excess: float
    ) -> Self:
        """Return this identifier calibrated on held-out ``texts`` with a known ``language``."""
        stats, language = col("fit"), col("language")
        label_entropy = stats["entropies"][language]
        # Use a bounded loss so a few mislabelled or mixed texts do not make scores underconfident.
        losses = [
            F.pow(1 - _posterior_probability(stats, label_entropy, t), 2)
            for t in _TEMPERATURES
        ]
        with spooled(texts.select(language, self._fit("text").alias("fit"))) as scored:
            scored = scored.where(stats["has_letter"])
            summary = scored.groupBy(language).agg(
                _quantile(label_entropy, 0.5).alias("usual"),
                array(*map(F.sum, losses)).alias("losses"),
            )
            by_language = {row.language: row for row in summary.collect()}
            if not by_language:
                return self
            medians = [
                by_language[i].usual if i in by_language else inf
                for i in range(len(self.languages))
            ]
            loss = np.sum([row.losses for row in by_language.values()], axis=0)
            # Pick the lowest temperature with a loss within one misclassified text of the minimum.
            temperature = _TEMPERATURES[np.argmax(loss <= loss.min() + 1)]
            tuned = replace(self, usual=medians, temperature=temperature)
            threshold = scored.agg(
                _quantile(tuned._excess(stats), 1 - reject_rate)
            ).first()[0]
        return replace(tuned, max_excess=max(threshold, min_excess))

    def _fit(self, text_col: str) -> Column:
        models, order = self.models, self.order

        def score_chunk(chunk: pa.Array) -> pa.Array:
            texts = decode_utf8(chunk)
            entropies, lengths = compute_cross_entropies(models, order, texts)
            has_letter = (any(map(str.isalpha, text)) for text in texts)
            return pa.array(
                list(zip(entropies.tolist(), lengths.tolist(), has_letter)),
                _SCORES_TYPE,
            )

        return map_texts(text_col, score_chunk, _SCORES_TYPE, CHUNK_BYTES)

    def _excess(self, stats: Column) -> Column:
        deviation = array_min(stats["entropies"]) - get(
            lit([*self.usual, inf]), _best(stats)
        )
        return when(deviation < 0, 0).otherwise(deviation) / sqrt(
            1 + _NOISY_CHARS / stats["chars"]
        )


def train_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    max_texts: int = 100_000,
    reject_rate: float = 0.005,
    min_excess: float = 0.4,
) -> LanguageIdentifier:
    """Train a language identifier on the texts that have a ``lang`` label.

    The models predict each character from the preceding ``order - 1``. They are fitted on at most
    ``max_texts`` distinct texts, with an equal quota per language, and keep every n-gram at 48
    bytes each. A language over its quota is sampled by taking the texts with the smallest hashes.

    A tenth of the texts, including their duplicates, is held out for calibration. The excess
    threshold is chosen to reject ``reject_rate`` of them, but is at least ``min_excess`` bits so
    that a clean corpus loses no rows. A language with too few texts for a holdout has no threshold.

    Rows with a null ``lang`` or a null or empty ``text`` are ignored. Duplicate rows all count.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    valid_df = labelled.where("lang IS NOT NULL AND text <> ''")
    valid_df = valid_df.select("lang", "text", xxhash64("text").alias("lot"))
    language_stats = _collect_language_stats(valid_df)
    if not language_stats:
        return LanguageIdentifier([], [], order, [])
    quota = max(max_texts // len(language_stats), 1)
    if max(row.texts for row in language_stats) > quota:
        ranked = add_row_numbers(
            valid_df.select("lang", "lot").distinct(), ["lang"], ["lot"]
        )
        language_stats = _collect_language_stats(
            ranked.where(col("row_number") <= quota)
        )

    languages, _, max_hashes, has_holdout = map(list, zip(*language_stats))
    language_id = array_position(lit(languages), col("lang")).cast("int") - 1
    texts = valid_df.withColumn("language", language_id)
    texts = texts.where(col("lot") <= get(long_array_literal(max_hashes), "language"))
    is_held_out = expr(_IS_HELD_OUT) & get(lit(has_holdout), "language")
    train_df = texts.where(~is_held_out).withColumn("text", to_utf8_bytes("text"))
    models = fit_models(train_df, len(languages), order)
    identifier = LanguageIdentifier(languages, models, order, [inf] * len(languages))
    return identifier.calibrated(texts.where(is_held_out), reject_rate, min_excess)


def _collect_language_stats(texts: DataFrame) -> list[Row]:
    """Collect the text count, maximum hash and holdout eligibility per ``lang``, sorted by name."""
    min_split_size_sql = (
        f"least(count_if({_IS_HELD_OUT}), count_if(NOT {_IS_HELD_OUT}))"
    )
    stats_df = texts.groupBy("lang").agg(
        count("*").alias("texts"),
        F.max("lot"),
        expr(f"{min_split_size_sql} >= {_MIN_TEXTS_PER_SPLIT}"),
    )
    language_stats = sorted(stats_df.limit(MAX_LANGUAGES + 1).collect())
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"Column lang has over {MAX_LANGUAGES} values")
    return language_stats


def _best(stats: Column) -> Column:
    """Return the index of the lowest cross-entropy language, or null if the text has no letters."""
    min_position = array_position(stats["entropies"], array_min(stats["entropies"]))
    return when(stats["has_letter"], min_position.cast("int") - 1)


def _posterior_probability(
    stats: Column, entropy: Column, temperature: float
) -> Column:
    """Return the posterior of the language with this cross-entropy, assuming a uniform prior.

    The characters of a text are not independent, so the effective length saturates for long texts.
    """
    effective_length = (
        stats["chars"] / (1 + stats["chars"] / _NOISY_CHARS) / temperature
    )

    def sum_likelihood_ratios(reference: Column) -> Column:
        ratios = transform(
            stats["entropies"],
            lambda other: F.pow(2.0, (reference - other) * effective_length),
        )
        return aggregate(ratios, lit(0.0), lambda acc, x: acc + x)

    return try_divide(lit(1.0), let(entropy, sum_likelihood_ratios))


def _quantile(bits: Column, fraction: float) -> Column:
    """Return an exact quantile, first rounding to 0.01 bits to keep the aggregation state small."""
    return percentile(rint(bits * 100), fraction) / 100
