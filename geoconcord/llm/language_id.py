"""Language identification by error-correcting output codes.

Every language gets a codeword of plus and minus ones. One binary classifier per
code position, a ridge regression on hashed letter trigrams, predicts that bit;
the language whose codeword fits the predicted bits best wins. Bits count by how
reliably they were predicted for each language in training, so a weak classifier
costs little. A small lead over the runner-up flags the text as ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 2048
_LETTER = re.compile(r"[^\W\d_]")
_ROWS_AT_ONCE = 256


def trigram_features(texts: list[str]) -> np.ndarray:
    """One row per text: root counts of its hashed byte trigrams, lower-cased, scaled to length 1."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        h = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
        row[:] = np.sqrt(np.bincount((h * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=BUCKETS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """One codeword per language: all distinct splits for up to five languages, else the best-spread random code."""
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, np.float32).T.reshape(n, len(splits))
    rng = np.random.default_rng(seed)
    drawn = [rng.choice([-1.0, 1.0], (n, 10 * int(np.ceil(np.log2(n))))).astype(np.float32) for _ in range(50)]
    return max(drawn, key=lambda code: -np.max(code @ code.T - 2 * code.shape[1] * np.eye(n)))


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, bit weights per language, and one linear classifier per bit."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def losses(self, features: np.ndarray) -> np.ndarray:
        """The weighted hinge loss of each language's codeword for each row."""
        bits = features @ self.weights
        return np.stack([np.maximum(0.0, 1.0 - bits * word) @ trust for word, trust in zip(self.code, self.trust)], 1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and lead over the runner-up, for texts that have letters."""
        odds = np.exp(-6.0 * self.losses(trigram_features(texts)))
        odds /= odds.sum(axis=1, keepdims=True)
        ranked = np.sort(odds, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if odds.shape[1] > 1 else 0.0)
        return [self.languages[i] for i in odds.argmax(axis=1)], ranked[:, -1], lead


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 4000,
                       ridge: float = 0.3) -> LanguageModel:
    """Learn the languages of ``lang`` from about ``max_rows`` texts, as many of each language where there are enough.

    Texts are chosen by their hash, and equal texts of a language count once.
    Rows without text or language are passed over; without any such row the
    model knows no language.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    distinct = known.select("lang", F.xxhash64("text").alias("key")).distinct()
    counts = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], *(np.zeros((0, 0), np.float32) for _ in range(3)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, max_rows / len(languages) / counts[k])])

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_features([t])[0].tobytes() for t in texts])

    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    rows = chosen.select("lang", packed("text").alias("x")).collect()
    y = np.array([languages.index(r["lang"]) for r in rows], int)
    # Each large array goes as soon as the next one is made, so that few are held at a time.
    x = np.empty((len(rows), BUCKETS), np.float32)
    for i in reversed(range(len(rows))):
        x[i] = np.frombuffer(rows.pop()["x"], np.float32)
    code = codewords(len(languages))
    share_of = np.bincount(y, minlength=len(languages)).clip(1)[y][:, None].astype(np.float32)
    scaled = x / np.sqrt(share_of)
    gram, wanted = scaled.T @ scaled, scaled.T @ (code[y] / np.sqrt(share_of))
    del scaled
    gram[np.diag_indices(BUCKETS)] += np.float32(ridge / 10)
    weights = np.linalg.solve(gram, wanted).astype(np.float32)
    del gram
    right = np.sign(x @ weights) == code[y]
    trust = np.stack([right[y == k].mean(axis=0) if (y == k).any() else np.ones(code.shape[1])
                      for k in range(len(languages))]).astype(np.float32)
    return LanguageModel(languages, code, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9), weights)


def identify_language(model: LanguageModel, text: Column, min_lead: float = 0.05) -> Column:
    """A struct of ``lang``, ``score`` and ``ambiguous`` for a text column.

    Texts that are null or have no letter are ``und`` with score 0 and not
    ambiguous, as is everything when the model knows no language.
    """
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        lang = np.full(len(texts), UNDETERMINED, object)
        score, ambiguous = np.zeros(len(texts)), np.zeros(len(texts), bool)
        usable = [i for i, t in enumerate(texts) if model.languages and t is not None and _LETTER.search(t)]
        for at in range(0, len(usable), _ROWS_AT_ONCE):
            rows = usable[at:at + _ROWS_AT_ONCE]
            lang[rows], score[rows], lead = model.predict([texts.iat[i] for i in rows])
            ambiguous[rows] = lead < min_lead
        return pd.DataFrame({"lang": lang, "score": score, "ambiguous": ambiguous})

    return identify(text)
