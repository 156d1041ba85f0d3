"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut between lines at two places drawn from its identifier. One match of the whole text
against repeated lines keeps the end of every repetition, which gives both cuts without a loop.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its break, or the last one without.
LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_FIELDS = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.large_string())])


def draws(seed: int, identifier: str) -> list[int]:
    """Four numbers below 2**32 for a document, the same at every run."""
    digits = hashlib.sha256(f"{seed}:{identifier}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, numbers: list[int], units: regex.Pattern, rate: int, suffix_first: int) -> dict:
    """The number of units, the form and the rearranged text; cuts are null where the text stays plain."""
    ends = [0, *units.fullmatch(text).ends(1)] if text else [0]
    n = len(ends) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= rate:
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, second = sorted(ends[number % (n + 1)] for number in numbers[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    form, start = (("spm", SUFFIX + suffix + PREFIX + prefix) if numbers[3] % 100 < suffix_first
                   else ("psm", PREFIX + prefix + SUFFIX + suffix))
    return {"n": n, "form": form, "prefix_chars": first, "middle_chars": second - first, "output": start + MIDDLE + middle}


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", output: str = "fim",
                   rate: int = 100, suffix_first: int = 50, seed: int = 7, unit: str = LINE) -> DataFrame:
    """Adds ``output``, a struct of n (units), form, prefix_chars, middle_chars and output (the new text).

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix
    first (form spm, else psm). The others stay as they are (form plain), as do empty and null texts
    and those that hold one of the marks. Rows that repeat an identifier are cut at the same draws.
    ``unit`` is a pattern without capture groups that, repeated, matches every text.
    """
    @F.arrow_udf(_RESULT)
    def of(identifiers: pa.Array, texts: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*+")
        return pa.array([rearrange(text.as_py() or "", draws(seed, identifier.as_py() or ""), units, rate, suffix_first)
                         for identifier, text in zip(identifiers, texts)], _FIELDS)

    return docs.withColumn(output, of(F.col(id_col).cast("string"), F.col(text_col)))


def restored(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    part = lambda i: F.get(F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(text))
