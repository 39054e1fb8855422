"""License detection by canonical digest lookup, using only built-in Spark functions.

Documents and known licenses are normalized to the same canonical form, loosely following the SPDX matching guidelines,
and hash-joined on their digests. A match always covers an entire document, paragraph or line. A license with modified
wording, or one that is only mentioned in prose, does not match.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    first,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from reelwise.llm.frames import unpack_rows, write_intermediate, text_of
from reelwise.llm.license_texts import LICENSE_BY_DIGEST, list_license_variants
from reelwise.operators.joins import join_lookup

# Maps spelling variants in license text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n]*"
# Require a copyright symbol, year or placeholder, so wrapped lines that happen to start with "copyright" don't match.
_RIGHTS_RESERVED_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:(?:all )?rights )?reserved"
_COPYRIGHT_LINE_PATTERN = rf"(?:copyright[ \t]*(?:\(c\)|[©\d\[<])|©|\(c\)[ \t]*\d).*(?:{_RIGHTS_RESERVED_PATTERN})?"
# The first line cannot be a continuation line, so "copyright" alone is enough there if the line is short.
_LEADING_COPYRIGHT_PATTERN = rf"\Acopyright\b.{{0,100}}$(?:{_RIGHTS_RESERVED_PATTERN})?"
_LIST_NUMBER_PATTERN = r"\d[.)][ \t]"
_IGNORED_TEXT_PATTERN = rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LEADING_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
# Matches clauses containing the licensor's name, after whitespace removal. All such licenses disclaim liability.
_HOLDER_NAME_PATTERN = "(neitherthename|softwareisprovidedby|innoeventshall).{1,120}?(maybeusedtoendorse|asisandany|beliable)"
_DISCLAIMER_MARKER = "beliable"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalog: each ``license`` with its ``text``, or only its ``canonical_sha256`` if it is long."""
    rows = [(license_id, text, None) for license_id, text in list_license_variants()]
    rows += [
        (license_id, None, digest) for digest, license_id in LICENSE_BY_DIGEST.items()
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license", "text", "canonical_sha256"])
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read extra catalog rows from a directory with one license per file, named ``<license>`` or ``<license>.txt``."""
    files = spark.read.format("binaryFile").load(directory)
    return files.select(
        regexp_extract("path", r"([^/]+?)(?:\.txt)?$", 1).alias("license"),
        col("content").cast("string").alias("text"),
        lit(None).cast("string").alias("canonical_sha256"),
    )


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Detect licenses in each row and return the ``keep`` columns, ``canonical_sha256``, ``licenses`` and ``findings``.

    ``known_licenses`` needs ``license`` and ``text`` columns; an optional ``canonical_sha256`` can replace the text.
    ``licenses`` is the sorted list of detected licenses. If the entire document matches a license, only that license
    is listed, regardless of any notices it quotes. Each finding has a ``scope`` (text, paragraph or line), a 1-based
    ``number`` within that scope, and a ``license``; single-line paragraphs are reported as lines. Matching ignores
    case, punctuation, whitespace, list numbers, copyright lines, spelling variants and the licensor's name in
    disclaimers. If two licenses have the same text, the first in alphabetical order is reported.

    Null and empty texts get the digest of the empty string and no findings. Texts are never truncated, and duplicate
    rows are preserved.
    """
    digest_lookup = write_intermediate(_build_digest_lookup(known_licenses))
    canonical_docs = docs.select(
        struct(*keep).alias("row"),
        monotonically_increasing_id().alias("row_id"),
        _canonicalize_lines(text_col).alias("lines"),
    )
    scopes = create_map(
        *(lit("text"), array("lines")),
        *(lit("paragraph"), split(btrim("lines", lit("\n")), "\n\n+")),
        *(lit("line"), split("lines", "\n")),
    )
    by_scope = canonical_docs.select(
        "row", "row_id", explode(scopes).alias("scope", "units")
    )
    units = by_scope.select(
        "row", "row_id", "scope", posexplode("units").alias("index", "unit")
    )
    units = units.filter((col("scope") != "paragraph") | col("unit").contains("\n"))
    joined = join_lookup(
        units.withColumn("digest", _canonical_digest("unit")).drop("unit"),
        digest_lookup,
        "digest",
        "left",
    )

    is_full_text = col("scope") == "text"
    is_match = col("license").isNotNull()
    finding = when(
        is_match, struct("scope", (col("index") + 1).alias("number"), "license")
    )
    full_text_license = F.max(when(is_full_text & is_match, array("license")))
    # Materialize first so the nondeterministic row IDs are stable before they are used as a shuffle key.
    by_row = write_intermediate(joined.filter(is_full_text | is_match)).groupBy(
        "row_id"
    )
    report = by_row.agg(
        first("row").alias("row"),
        lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias(
            "canonical_sha256"
        ),
        coalesce(full_text_license, sort_array(collect_set("license"))).alias(
            "licenses"
        ),
        sort_array(collect_list(finding)).alias("findings"),
    )
    return unpack_rows(
        report,
        {name: col(name) for name in ("canonical_sha256", "licenses", "findings")},
    )


def _build_digest_lookup(known_licenses: DataFrame) -> DataFrame:
    canonical_texts = known_licenses.select(
        "license", _canonicalize_lines("text").alias("unit")
    ).filter(col("unit").rlike(r"[^\n]"))
    digests = canonical_texts.select(
        "license", _canonical_digest("unit").alias("digest")
    )
    if "canonical_sha256" in known_licenses.columns:
        digests = digests.union(
            known_licenses.select("license", unhex("canonical_sha256"))
        )
    return digests.dropna().groupBy("digest").agg(F.min("license").alias("license"))


def _canonicalize_lines(text_col: str) -> Column:
    """Lowercase the text, strip ignored content, normalize spellings, and keep only letters, digits and newlines."""
    text = regexp_replace(lower(text_of(text_col)), r"\r\n?", "\n")
    text = regexp_replace(text, _IGNORED_TEXT_PATTERN, "")
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(canonical))
    # Drop the article, or "a GPL" would collide with "AGPL" once whitespace is removed.
    text = replace(text, lit(" a gpl"), lit(" gpl"))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _canonical_digest(lines_col: str) -> Column:
    text = replace(lines_col, lit("\n"))
    without_holder = when(
        text.contains(_DISCLAIMER_MARKER),
        regexp_replace(text, _HOLDER_NAME_PATTERN, "$1$2"),
    ).otherwise(text)
    return unhex(sha2(without_holder, 256))
