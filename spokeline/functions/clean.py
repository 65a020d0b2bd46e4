"""Cleansing rules: vocabularies, email, phone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Synonym vocabularies: label -> accepted lower-case spellings. Anything else takes the default.
STATION_STATUS = {"ACTIVE": ["active", "in_service"], "INACTIVE": ["inactive", "out_of_service"]}
BIKE_TYPE = {"CLASSIC": ["classic", "regular"], "EBIKE": ["ebike", "electric"]}
BIKE_STATUS = {
    "ACTIVE": ["available", "active", "in_service"],
    "INACTIVE": ["inactive", "out_of_service", "repair"],
}
GENDER = {"MALE": ["male", "m"], "FEMALE": ["female", "f"]}
KYC_STATUS = {
    "VERIFIED": ["verified", "approved"],
    "PENDING": ["pending"],
    "REJECTED": ["rejected", "failed"],
}

# Accepted email shape; the value is kept only if the untrimmed text matches it whole.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# A phone is a whole number with an optional leading plus sign.
PHONE_PATTERN = r"\A\+?[0-9]+\z"


def standardize(col: Column, vocabulary: dict[str, list[str]], default: str,
                trim: bool = False) -> Column:
    """Map spellings to one label. Input is lower-cased (and trimmed when asked)."""
    key = F.lower(F.trim(col) if trim else col)
    out = None
    for label, spellings in vocabulary.items():
        cond = key.isin(*spellings)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def clean_email(col: Column) -> Column:
    return F.when(col.rlike(EMAIL_PATTERN), F.lower(F.trim(col)))


def clean_phone(col: Column, keep_digits: int = 10) -> Column:
    """Digits of a whole-number phone without leading zeros, last `keep_digits` kept."""
    t = F.trim(col)
    digits = F.regexp_replace(F.regexp_replace(t, r"\A\+", ""), r"\A0+(?=\d)", "")
    return F.when(t.rlike(PHONE_PATTERN), F.right(digits, F.lit(keep_digits)))
