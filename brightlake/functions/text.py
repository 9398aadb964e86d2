"""Text normalisation used across silver and gold."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalizer(form: str):
    @F.pandas_udf(StringType())
    def normalize(s: pd.Series) -> pd.Series:
        return s.str.normalize(form)

    normalize.__name__ = f"unicode_{form.lower()}"
    return normalize


# Spark has no built-in Unicode normalisation; these Arrow-batched helpers
# call Python's unicodedata through pandas on whole column batches.
unicode_nfc = _normalizer("NFC")
unicode_nfkc = _normalizer("NFKC")


def squash_spaces(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def clean_email(c: Column) -> Column:
    """Trimmed, lower-cased address; empty gives null."""
    e = F.lower(F.trim(c))
    return F.when(e != "", e)


def clean_name(c: Column) -> Column:
    """Unicode NFC, trimmed, inner white space collapsed, case kept."""
    return squash_spaces(unicode_nfc(c))


def clean_code(c: Column) -> Column:
    """Trimmed, upper-cased code; empty gives null."""
    code = F.upper(F.trim(c))
    return F.when(code != "", code)


def clean_category(c: Column) -> Column:
    """Category path with each level trimmed, rejoined by ' > ', lower-cased."""
    parts = F.transform(F.split(c, ">"), lambda p: F.trim(p))
    return F.lower(F.array_join(parts, " > "))


def search_term(c: Column) -> Column:
    """Search text in NFKC, lower-cased, trimmed, inner spaces collapsed."""
    return squash_spaces(F.lower(unicode_nfkc(c)))


def email_is_valid(email: Column) -> Column:
    """One '@' with text before it and a dot in the text after it."""
    return F.coalesce(email.rlike(r"^[^@]+@[^@]*\.[^@]*$"), F.lit(False))
