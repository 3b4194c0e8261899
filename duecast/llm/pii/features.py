"""Boolean features of a PII candidate's format and context, packed into a bitmask."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, length, shiftleft, translate

from duecast.llm.pii.candidates import KINDS, extract_digits, is_address, is_card

DIGIT_COUNTS = [7, 9, 10, 11, 13, 15, 16, 17]
# Patterns matched against the candidate value itself.
FORMAT_PATTERNS = {
    "international": r"^(?:\+|00)",
    "trunk prefix": r"^\(?0",
    "card issuer": r"^(?:4|5[1-5]|3[47]|6)",
    "area in brackets": r"\([0-9]{2,5}\)",
    "three, three, four": r"[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$",
    "only digits": r"^[0-9]++$",
    "space": " ",
    "hyphen": "-",
    "point": r"\.",
    "one point": r"^[0-9]++\.[0-9]++$",
    "decimals": r"^\(?[0-9]++\.[0-9]++(?:[ /-]++[0-9]++(?:\.[0-9]++)?+)*+$",
    "thousands": r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
    "date": r"^(?:(?:19|20)[0-9]{2}[-./]|[0-9]{2}[-./][0-9]{2}[-./](?:19|20)[0-9]{2})",
    "colon": ":",
    "four between colons": r"\p{XDigit}{4}:",
    "disguised": r"[\[(](?:at|dot|AT|DOT|\.)[\])]| (?:dot|DOT) |@",
    "name with separator": r"^[A-Za-z]++[._][A-Za-z0-9]",
}
# Context keywords and symbols that indicate either PII or a non-PII number.
BEFORE_PATTERNS = {
    "contact": r"\b(?:call|tel|phone|mobile|cell|fax|dial|contact|reach|write|e?-?mail|telefon|t[eé]l[eé]fono|t[eé]l)",
    "payment": r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)",
    "network": r"\b(?:ip|host|server|address|client|login|ping|gateway)\b",
    "version": r"(?:\b(?:version|release|build|firmware|section|chapter)\W*|\bv)$",
    "other number": r"\b(?:order|invoice|isbn|serial|tracking|ref|id|sku|part|ticket|timestamp|total|ean)\b[^a-z]*$",
    "attached": r"(?:[a-z0-9#$€£_=/]|[0-9][.,-])$",
}
AFTER_PATTERNS = {
    "attached": r"^(?:[a-z_]|[.,-][0-9])",
    "unit": r"^ ?(?:[%$€£]|(?:usd|eur|km|kg|ms|bytes)\b)",
}


def feature_bitmask() -> Column:
    """Return a bitmask column with one bit per feature, for rows produced by ``generate_candidates``."""
    value = col("value")
    features = [
        *[col("kind") == kind for kind in KINDS],
        *[length(extract_digits(value)) >= count for count in DIGIT_COUNTS],
        is_card(value),
        is_address(translate(value, "[]", "")),
        *[value.rlike(pattern) for pattern in FORMAT_PATTERNS.values()],
        *[
            col("before").rlike(f"(?i){pattern}")
            for pattern in BEFORE_PATTERNS.values()
        ],
        *[col("after").rlike(f"(?i){pattern}") for pattern in AFTER_PATTERNS.values()],
    ]
    return reduce(
        operator.add,
        [
            shiftleft(feature.cast("bigint"), bit)
            for bit, feature in enumerate(features)
        ],
    )
