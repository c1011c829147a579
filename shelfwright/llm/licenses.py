"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences containing a legal keyword are normalised and replaced
by the identifiers of the patterns they match, and the identifier sequence is matched against
ordered rules. This runs in a single pass of built-in Spark expressions, with no shuffle.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfwright.llm.license_rules import (
    LICENSE_CATEGORIES,
    RESERVED_BEFORE_GRANT_PATTERN,
    LEGAL_KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "Unknown"

# Terminal punctuation plus whitespace (except after "v" or a company suffix), or a blank line.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.|\binc\.|\bltd\.|\bcorp\.|\bco\.)\s|\n[ \t\r*#/]*+\n"
)
# Match each licence in an SPDX tag's OR/AND expression. A tag extends to the end of its line.
_TAG = "spdx-license-identifier:"
_JOINT = r" (?:or|and) (?!later)"
_TAGGED_LICENSE_PATTERN = rf"(?:{_TAG}|\G(?!^){_JOINT})((?:(?!{_JOINT})[^\n])*+)"
_OR_LATER_PATTERN = r"(?<=\d)\+"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}.]+"
_NON_DECIMAL_DOT_PATTERN = r"(?<!\d)\.|\.(?!\d)"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan each document's full `text` and add the following licence columns.

    - `license_sentences`: the identifiers of its legal sentences in order, with "Unknown" for any
      that matches no pattern. An unknown sentence inside a licence text prevents a match.
    - `licenses`: the distinct licences matched by the rules, in order of appearance.
    - `license_category`: their most restrictive category; "unknown" if there are legal sentences
      but no licence, and "none" if there are neither, as for a null or empty text.

    Sentences may span lines and appear in comments. An `SPDX-License-Identifier` tag also counts as
    a sentence, and all its licences are reported, including alternatives. Rows are processed
    independently. Other columns are preserved, unless an output column overwrites them.
    """
    scanned_df = documents.withColumn(
        "license_sentences", classify_sentences(col("text"))
    )
    scanned_df = scanned_df.withColumn(
        "licenses", match_licenses(col("license_sentences"))
    )
    category_exprs = [
        when(exists("licenses", _matches_prefix(pattern)), category)
        for category, pattern in LICENSE_CATEGORIES.items()
    ]
    fallback = when(size("license_sentences") > 0, "unknown").otherwise("none")
    return scanned_df.withColumn(
        "license_category", coalesce(*category_exprs, fallback)
    )


def classify_sentences(text: Column) -> Column:
    """Return the identifiers of a text's legal sentences, in order."""
    # Prefilter on each keyword's longest word: most texts and sentences have none and can be skipped.
    prefilter_terms = sorted(
        {max(keyword.split(), key=len) for keyword in LEGAL_KEYWORDS}
    )
    canonical_text = replace(lower(text), lit("licenc"), lit("licens"))
    candidate_texts = F.filter(array(canonical_text), _contains_any(prefilter_terms))
    sentences = flatten(transform(candidate_texts, _split_sentences))
    normalised = transform(
        F.filter(sentences, _contains_any(prefilter_terms)), _normalise_sentence
    )
    return flatten(
        transform(
            F.filter(normalised, _contains_any(LEGAL_KEYWORDS)),
            _match_sentence_identifiers,
        )
    )


def match_licenses(identifiers: Column) -> Column:
    """Find distinct licences by rewriting `<sentence><sentence>` to `[licence]`, rule by rule."""
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    sequence = regexp_replace(sequence, RESERVED_BEFORE_GRANT_PATTERN, "")
    for name, sentence_ids in LICENSE_RULES:
        rule_sequence = "".join(f"<{sentence_id}>" for sentence_id in sentence_ids)
        sequence = replace(sequence, lit(rule_sequence), lit(f"[{name}]"))
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]")))


def _split_sentences(text: Column) -> Column:
    """Split text into sentences, giving each licence in an SPDX tag its own tag and sentence."""
    return split(
        regexp_replace(text, _TAGGED_LICENSE_PATTERN, f"\n\n{_TAG} $1\n\n"),
        _SENTENCE_END_PATTERN,
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = regexp_replace(sentence, _OR_LATER_PATTERN, " or later ")
    return trim(
        regexp_replace(
            regexp_replace(sentence, _NON_DECIMAL_DOT_PATTERN, " "),
            _NON_WORD_PATTERN,
            " ",
        )
    )


def _match_sentence_identifiers(sentence: Column) -> Column:
    """Return all matching identifiers by position, as unpunctuated lines merge into one sentence."""
    matches = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"), lit(name).alias("name")
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    identifiers = sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "name"
    ]
    return F.filter(
        array_append(identifiers, UNKNOWN),
        lambda name, index: (index == 0) | (name != UNKNOWN),
    )


def _contains_any(substrings: Iterable[str]) -> Callable[[Column], Column]:
    return lambda text: reduce(or_, map(text.contains, substrings))


def _matches_prefix(pattern: str) -> Callable[[Column], Column]:
    return lambda name: name.rlike(f"^(?:{pattern})")
