"""License scan: ordered signature rules over whole texts.

A text is searched for a rule's pattern only if it holds the rule's keyword.
Of detections that overlap, one inside a longer one is dropped, and of two
over the same words the rule listed first stays.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.license_rules import PHRASE_RULES, SIGNATURES, Rule
from formshred.llm.rows import field, let, pack, read_documents, unpack

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# No signature spans more words.
LONGEST = 60

RULES = "array<struct<rank:int,label:string,keyword:string,pattern:string,confidence:double>>"
SPAN = "array<struct<label:string,first_word:int,last_word:int,confidence:double>>"


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find license notices, names, addresses and identifiers in every text.

    Adds ``n_words``, ``phrases`` (every place of the general license
    phrases) and ``licenses`` (the detections that remain once overlaps are
    resolved). Both are arrays of label, first and last word (from 0) and
    confidence, in text order. Null and empty texts have no words and two
    empty arrays.
    """
    body = F.translate(F.coalesce(field(text), F.lit("")), UPPER, LOWER)
    words = pack(docs).withColumn("words", F.filter(F.split(body, BETWEEN_WORDS), lambda w: w != ""))
    keywords = F.array(*[F.lit(word) for word in sorted({rule.keyword for rule in [*PHRASE_RULES, *SIGNATURES]})])
    gated = words.withColumn("keywords", F.array_intersect("words", keywords)).withColumn(
        "numbered", F.when(F.size("keywords") > 0, _numbered(F.col("words")))
    )
    found = gated.withColumn("phrases", _detect(PHRASE_RULES)).withColumn("all", _detect(SIGNATURES))
    return unpack(
        found,
        n_words=F.size("words").cast("long"),
        phrases=F.coalesce(_spans(F.col("phrases")), F.from_json(F.lit("[]"), SPAN)),
        licenses=F.coalesce(_spans(_outermost(F.col("all"))), F.from_json(F.lit("[]"), SPAN)),
    )


def _numbered(words: Column) -> Column:
    """The words with their positions, as in ``0:all 1:rights 2:reserved``, and a space."""
    return F.concat(
        F.array_join(F.transform(words, lambda w, i: F.concat(i.cast("string"), F.lit(":"), w)), " "), F.lit(" ")
    )


def _pattern(rule: Rule) -> str:
    """The rule's pattern for numbered words."""
    words = rule.pattern.replace(" ?", "\0").replace(" ", r" \d+:").replace("\0", r"( \d+:)?")
    return rf"\b\d+:(?:{words})(?= )"


def _entry(rule: Rule) -> dict[str, object]:
    return {**rule._asdict(), "pattern": _pattern(rule)}


def _detect(rules: list[Rule]) -> Column:
    """All matches of the rules whose keyword is there; null for a text that can't match."""
    table = F.from_json(F.lit(json.dumps([{"rank": i, **_entry(rule)} for i, rule in enumerate(rules)])), RULES)

    def matches(rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("numbered", rule["pattern"], F.lit(0)),
            lambda found: F.struct(
                F.substring_index(found, ":", 1).cast("int").alias("first"),
                (-F.regexp_extract(found, r"(\d+):[^:]*$", 1).cast("int")).alias("minus_last"),
                rule["rank"].alias("rank"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    there = F.filter(table, lambda rule: F.array_contains("keywords", rule["keyword"]))
    return F.when(F.col("numbered").isNotNull(), F.sort_array(F.flatten(F.transform(there, matches))))


def _outermost(found: Column) -> Column:
    """The detections that no other one covers.

    They are sorted by first word, longest first, then by rule. What covers a
    detection therefore stands before it, and begins fewer than ``LONGEST``
    words earlier, where each rule has one match a word at most.
    """

    def uncovered(all_found: Column) -> Column:
        reach = LONGEST * F.size(F.array_distinct(F.transform(all_found, lambda d: d["rank"])))
        return let(
            reach,
            lambda r: F.filter(
                all_found,
                lambda d, i: ~F.exists(
                    F.slice(all_found, F.greatest(i - r, F.lit(0)) + 1, F.least(i, r)),
                    lambda earlier: earlier["minus_last"] <= d["minus_last"],
                ),
            ),
        )

    return let(found, uncovered)


def _spans(found: Column) -> Column:
    return F.transform(
        found,
        lambda d: F.struct(
            d["label"].alias("label"),
            d["first"].alias("first_word"),
            (-d["minus_last"]).alias("last_word"),
            d["confidence"].alias("confidence"),
        ),
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its license phrases, all license labels and the surest detection's confidence."""
    found = scan_licenses(read_documents(spark, base).select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["first_word"].cast("long"))
    phrases = F.transform("phrases", lambda p: p["label"])
    licenses = F.transform("licenses", lambda p: p["label"])
    sure = F.array_max(F.transform(F.concat("phrases", "licenses"), lambda p: p["confidence"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrases)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(F.concat(phrases, licenses))), ",").alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"),
        "licenses",
    )
