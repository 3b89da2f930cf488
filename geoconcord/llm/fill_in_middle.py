"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix and written with
a mark before each part, the middle last. The cuts, and whether the suffix comes
before the prefix, depend only on the text's key and a seed, so a rerun gives
the same output. :func:`restored_text` gives the text back.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A line with its line feed, or what follows the last one. Every repetition of the group is kept by the match.
_LINES = regex.compile(r"([^\n]*\n|[^\n]+)*+")


@dataclass(frozen=True)
class Settings:
    """Percentages of texts to rearrange, and of those, to write suffix first; the seed of all choices."""
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7


def rearranged(text: str, key: str, settings: Settings) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, code points of the prefix, of the middle, output) of one text."""
    ends = _LINES.fullmatch(text).ends(1)
    digest = hashlib.sha256(f"{settings.seed}:{key}".encode()).digest()
    one, two, chosen, order = (int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))
    if not text or chosen % 100 >= settings.rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    cuts = [0, *ends]
    start, end = sorted((cuts[one % len(cuts)], cuts[two % len(cuts)]))
    before, after = PREFIX + text[:start], SUFFIX + text[end:]
    suffix_first = order % 100 < settings.suffix_first
    output = (after + before if suffix_first else before + after) + MIDDLE + text[start:end]
    return len(ends), "spm" if suffix_first else "psm", start, end - start, output


def fill_in_middle(text: Column, key: Column, settings: Settings = Settings()) -> Column:
    """A struct with the number of lines ``n``, the ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle), or ``plain`` for texts left as they are: empty ones, those that
    contain a mark, and those beyond the rate. A null text or key counts as
    empty. Equal keys give equal choices.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [rearranged(t or "", k or "", settings) for t, k in zip(texts, keys)]
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearrange(text, key.cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output) \
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
