"""Licence scans by canonical digests, in built-in functions only.

Texts and known licences are brought to one canonical form, in the spirit of the SPDX matching guidelines, and joined
on its SHA-256. A text is looked up as a whole, and so is each of its paragraphs and lines. Nothing is searched for
inside these, so a sentence that merely mentions a licence matches none.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    broadcast,
    btrim,
    col,
    concat,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.expressions import evaluate_once, named_columns
from tallyhouse.llm.frames import document_text, materialize
from tallyhouse.llm.known_licenses import (
    FAMILIES,
    ALL_RIGHTS_RESERVED_ID,
    LICENSES_WITH_RIGHTS_RESERVED,
)

MAX_BROADCAST_DIGESTS = 200_000

# Spellings that mean the same in a licence, each with the one that stands for it.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Patterns start with a fixed character where they can, which lets the search skip ahead.
_LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})[^\n]*?(?=all rights reserved|\n)"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h])[.)] +(?=\p{L})"


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """What each document says about its licence, by the wordings in `known` (`license_id`, `family`, `text`).

    The columns are `doc_id`, the `digest` of the whole canonical text, `is_license_text` if that is a known wording,
    the sorted `licenses` found, and the most restrictive `family` among them or null. Paragraphs and lines count only
    if the whole text is no known wording. Null and empty texts have the digest of nothing, and no licence. Rows with
    the same id, or without one, that have the same text give one row.

    A row of `known` without a text may have a `digest` instead, from an earlier scan of that text. "All rights
    reserved" doesn't count beside a licence that has these words in its own heading.
    """
    digests = materialize(_known_digests(known))
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        digests = broadcast(digests)

    texts = _canonicalize_text(
        documents.select("doc_id", "text", xxhash64(document_text()).alias("version"))
    )
    parts = r"concat(array(text), if(contains(text, '\n\n'), split(text, '\n\n'), array()), split(text, '\n'))"
    parts = texts.select("doc_id", "version", posexplode(expr(parts)))
    parts = parts.select(
        "doc_id", "version", *named_columns(is_whole="pos = 0", part=_digest("col"))
    )
    matches = parts.join(digests, "part", "left").where(
        "is_whole OR license_id IS NOT NULL"
    )

    strictness = struct(
        array_position(lit(FAMILIES), col("family")).alias("rank"),
        "family",
        "license_id",
    )
    found = matches.withColumn("match", when(col("license_id").isNotNull(), strictness))
    found = found.groupBy("doc_id", "version").agg(
        *named_columns(
            digest="max(part) FILTER (WHERE is_whole)",
            as_whole="collect_set(match) FILTER (WHERE is_whole)",
            anywhere="collect_set(match)",
        )
    )
    is_heading = arrays_overlap(
        "anywhere.license_id", lit(LICENSES_WITH_RIGHTS_RESERVED)
    )
    found = found.withColumn(
        "anywhere",
        F.filter(
            "anywhere",
            lambda one: (one.license_id != ALL_RIGHTS_RESERVED_ID) | ~is_heading,
        ),
    )
    counted = "if(size(as_whole) > 0, as_whole, anywhere)"
    result = named_columns(
        is_license_text="size(as_whole) > 0",
        licenses=f"sort_array(array_distinct({counted}.license_id))",
        family=f"array_max({counted}).family",
    )
    return found.select("doc_id", "digest", *result)


def _known_digests(known: DataFrame) -> DataFrame:
    given = col("digest") if "digest" in known.columns else lit(None)
    wordings = _canonicalize_text(
        known.select(
            "license_id", "family", "text", given.cast("string").alias("given")
        )
    )
    part = when(col("text") != "", _digest("text")).otherwise(col("given"))
    return (
        wordings.select("license_id", "family", part.alias("part"))
        .where("part IS NOT NULL")
        .distinct()
    )


def _canonicalize_text(rows: DataFrame) -> DataFrame:
    """Reduce `text` to line ends, digits and lower-case letters, without copyright lines or variant spellings."""
    text = concat(lit("\n"), lower(document_text()), lit("\n"))
    text = regexp_replace(text, rf"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", "\n")
    text = regexp_replace(
        _replace_all(text, {"&": " and ", "\n": " \n "}), r"[^a-z \n\p{L}\p{N}]+", " "
    )
    rows = rows.withColumn("text", evaluate_once(text))

    # A spelling of two words can be wrapped, and "version 2.0", "v2.0" and "2" all name the same version.
    respelled = regexp_replace(
        "text", r" copyright\s+(?=(?:owner|holder)s? )", " copyright "
    )
    respelled = _replace_all(
        respelled, {f" {old} ": f" {new} " for old, new in EQUIVALENT_SPELLINGS.items()}
    )
    respelled = regexp_replace(
        respelled, r" (?:v(?:ersion)?(?=\s*\d)|(?<=\d )0(?= ))", " "
    )
    varies = "|".join(spelling.split()[-1] for spelling in EQUIVALENT_SPELLINGS)
    text = when(
        col("text").rlike(rf" (?:{varies}|v(?:ersion)?\s*\d|0 )"), respelled
    ).otherwise(col("text"))
    return rows.withColumn(
        "text", evaluate_once(btrim(replace(text, lit(" ")), lit("\n")))
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda done, pair: replace(done, *map(lit, pair)), replacements.items(), text
    )


def _digest(name: str) -> Column:
    return sha2(replace(col(name), lit("\n")), 256)
