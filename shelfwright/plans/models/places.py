"""Fuzzy matching of shipping addresses that refer to the same place.

Two address variants match if they share a city or postcode, have the same country, house and unit
numbers, and their street names differ by at most one edit: a deletion, insertion, substitution or
adjacent transposition. Directions and single-letter names must match exactly, as "7 E Oak" and
"7 W Oak" are different houses. Transitively matching variants form a group.

A typo in a number usually yields a neighbour's address, so it is tolerated only for a group with a
single recipient, which is merged into that recipient's address one edit away. Groups with multiple
recipients are never merged with each other. Blocking on shared signatures limits candidate pairs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    lower,
    map_from_arrays,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from shelfwright.functions.reuse import pushdown_barrier
from shelfwright.functions.text import null_if_empty, coalesce_empty
from shelfwright.operators.edits import with_shared_typo_keys
from shelfwright.operators.graphs import cluster_by_shared_values
from shelfwright.operators.joins import lookup
from shelfwright.plans.orders.terms import SHIPPING
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import checkpoint_to_parquet
from shelfwright.sources.shop import Shop

PLACE_FIELDS = ("street", "city", "region", "country_id", "postcode")

# Postal abbreviations of the words in street names.
ABBREVIATIONS = {
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "e": "east",
    "hwy": "highway",
    "ln": "lane",
    "n": "north",
    "ne": "northeast",
    "nw": "northwest",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "s": "south",
    "se": "southeast",
    "sq": "square",
    "st": "street",
    "sw": "southwest",
    "ter": "terrace",
    "w": "west",
}
# A unit is a known keyword with a number or letter, or any standalone short word and number.
_UNIT_KEYWORD_PATTERN = r"(?:\b(?:apartment|apt|flat|floor|fl|room|suite|ste|unit)\b|#)"
_UNIT_PATTERN = _UNIT_KEYWORD_PATTERN + r"[. #]*+(\d++\p{L}?|\p{L}\d*+)\b"
_ENTRANCE_PATTERN = r" \b(?:back|front|rear|side)(?: (?:door|entrance|gate))?\.?"
_PART_END_PATTERN = rf"(?:{_ENTRANCE_PATTERN})? ?(?:[\n,(]|\z)"
_STANDALONE_UNIT_PATTERN = (
    r"[\n,] ?\p{L}{0,9}[. #]*+(\d++\p{L}?)\.?" + _PART_END_PATTERN
)
# A unit or a name, such as a company name, may precede the part that starts with the house number.
_STREET_PREFIX_PATTERN = rf"\A ?(?:{_UNIT_PATTERN}|\D*)[\n,] ?" + r"(?=\d+\p{L}? \p{L})"
# The street line runs from the start, through at least one letter, to a unit or a delivery note.
_STREET_LINE_PATTERN = (
    r"(?s)\A\P{L}*+\p{L}.*?" + f"(?={_UNIT_PATTERN}|{_PART_END_PATTERN})"
)

_EXACT_MATCH_WORD_PATTERN = (
    r"^(?:\p{L}|[ns][ew]|(?:north|south)?(?:east|west)|north|south)$"
)


def with_spelling_key(addresses: DataFrame) -> DataFrame:
    """Return shipping addresses with a `spelling` hash key over the recipient and address."""
    fields = [null_if_empty(trim(field)).alias(field) for field in PLACE_FIELDS]
    shipping_addresses = addresses.filter(col("address_type") == SHIPPING).select(
        col("entity_id").alias("address_id"),
        col("parent_id").alias("order_id"),
        concat("firstname", lit(" "), "lastname").alias("recipient"),
        struct(*fields).alias("form"),
    )
    # An address missing its street, or both city and postcode, is ambiguous and gets a unique key.
    is_incomplete = (
        col("form.street").isNull() | coalesce("form.city", "form.postcode").isNull()
    )
    key_fields = struct("recipient", "form", when(is_incomplete, col("address_id")))
    return shipping_addresses.withColumn(
        "spelling", unhex(sha2(to_json(key_fields), 256))
    )


def build_match_candidates(variants: DataFrame) -> DataFrame:
    """Build the `block` key and comparison `text` per `node`, rule (`by_recipient`) and town."""
    street = regexp_replace(lower("form.street"), r"[^\S\n]+", " ")
    named_units = null_if_empty(
        concat_ws(" ", regexp_extract_all("street", lit(_UNIT_PATTERN)))
    )
    address_parts = struct(
        _normalize_text("recipient").alias("recipient"),
        coalesce_empty(_normalize_text("form.country_id")).alias("country"),
        array_compact(
            array(_normalize_text("form.city"), _normalize_text("form.postcode"))
        ).alias("towns"),
        coalesce(
            named_units, regexp_extract("street", _STANDALONE_UNIT_PATTERN, 1)
        ).alias("unit"),
        regexp_extract(
            regexp_replace("street", _STREET_PREFIX_PATTERN, ""),
            _STREET_LINE_PATTERN,
            0,
        ).alias("line"),
    )
    street_numbers = concat_ws(
        " ", regexp_extract_all("line", lit(r"\d++(?:\p{L}\b)?"), 0)
    )
    # Expanding stops `St` from matching `Ct`; abbreviating keeps a typo in `Blvd` to one edit.
    number_rule = _build_match_rule(
        concat_ws("/", "country", street_numbers, "unit"),
        _normalize_street(r"\p{L}+", ABBREVIATIONS),
    )
    abbreviation_by_word = {word: abbr for abbr, word in ABBREVIATIONS.items()}
    recipient_rule = _build_match_rule(
        col("recipient"),
        concat(_normalize_street(r"\p{L}+|\d+", abbreviation_by_word), "unit"),
    )
    return (
        repartition_without_coalescing(variants, "node")
        .withColumn("street", pushdown_barrier(street))
        .select("node", inline(array(address_parts)))
        .select("node", "towns", posexplode(array(number_rule, recipient_rule)))
        .select("node", "towns", (col("pos") == 1).alias("by_recipient"), "col.*")
        .filter(col("scope").isNotNull() & (col("text") != ""))
        .withColumn("town", explode("towns"))
        .select(
            "node",
            "by_recipient",
            concat_ws(" in ", "scope", "town").alias("block"),
            "text",
        )
    )


def find_fuzzy_matches(candidates: DataFrame) -> DataFrame:
    """Return each matched `node` with its address cluster (`group`) and recipient one (`circle`).

    Typo keys are computed once per distinct text. Texts that share no key are dropped early, so
    the shuffle size per address doesn't grow with the number of streets in its town.
    """
    candidates = candidates.withColumn("block", concat_ws(" ", "by_recipient", "block"))
    keys = ["by_recipient", "block", "text"]
    distinct_texts = checkpoint_to_parquet(
        candidates.groupBy(keys).agg(
            F.min("node").alias("node"), (count("*") > 1).alias("copied")
        )
    )
    exact_matches = lookup(
        candidates, distinct_texts.filter("copied"), keys, "left_semi"
    )
    typo_keys = with_shared_typo_keys(distinct_texts.drop("copied"))
    match_keys = exact_matches.withColumnRenamed("text", "slip").unionByName(typo_keys)
    node = struct("by_recipient", "node")
    # Use two hashes, as 64 bits would collide among billions of rows.
    signature = struct(*[xxhash64(lit(seed), "block", "slip") for seed in (1, 2)])
    clusters = cluster_by_shared_values(
        match_keys.select(node.alias("node"), signature.alias("value"))
    )
    by_recipient = col("node.by_recipient")
    cluster_id = col("cluster.node")
    return clusters.groupBy(col("node.node").alias("node")).agg(
        F.min(when(~by_recipient, cluster_id)).alias("group"),
        F.min(when(by_recipient, cluster_id)).alias("circle"),
    )


def with_canonical_group(clustered: DataFrame) -> DataFrame:
    """Add `home`, the canonical group of each address variant.

    A multi-recipient group maps to itself. A single-recipient group maps to the top-ranked group in
    its recipient clusters (`circle`), preferring multi-recipient groups, then the most used.
    """
    recipient_key = coalesce(_normalize_text("recipient"), col("node").cast("string"))
    group_stats = clustered.groupBy("group").agg(
        (F.min(recipient_key) < F.max(recipient_key)).alias("shared"),
        F.sum("uses").alias("uses"),
    )
    memberships = lookup(
        clustered.select("group", "circle").dropna().distinct(), group_stats, "group"
    )
    top_groups = memberships.groupBy("circle").agg(
        F.max(struct("shared", "uses", "group")).alias("best")
    )
    canonical_groups = lookup(
        memberships.filter(~col("shared")), top_groups, "circle"
    ).groupBy("group")
    canonical_groups = canonical_groups.agg(F.max("best")["group"].alias("home"))
    return lookup(clustered, canonical_groups, "group").withColumn(
        "home", coalesce("home", "group")
    )


def _normalize_text(column: str) -> Column:
    """Lowercase the column and keep only letters and digits; return null if none remain."""
    return null_if_empty(regexp_replace(lower(column), r"[^\p{L}\p{N}]+", ""))


def _normalize_street(word_pattern: str, replacements: Mapping[str, str]) -> Column:
    """Concatenate the street line's words after replacement, uppercasing exact-match words."""
    replacement_map = map_from_arrays(
        lit(list(replacements)), lit(list(replacements.values()))
    )
    words = regexp_extract_all("line", lit(word_pattern), 0)
    words = transform(words, lambda word: coalesce(replacement_map[word], word))
    marked_words = transform(
        words, lambda w: when(w.rlike(_EXACT_MATCH_WORD_PATTERN), upper(w)).otherwise(w)
    )
    return array_join(marked_words, "")


def _build_match_rule(scope: Column, text: Column) -> Column:
    return struct(scope.alias("scope"), text.alias("text"))


def match_places(addresses: DataFrame) -> DataFrame:
    """Resolve each shipping address to a place and that place's canonical address.

    `place_id` is the place's lowest address ID. The canonical address is the most complete variant,
    with ties going to the most used, then the oldest.
    """
    keyed_addresses = checkpoint_to_parquet(with_spelling_key(addresses))
    variants = checkpoint_to_parquet(
        keyed_addresses.groupBy("spelling", "recipient", "form").agg(
            F.min("address_id").alias("node"), count("*").alias("uses")
        )
    )
    clustered = variants.join(
        find_fuzzy_matches(checkpoint_to_parquet(build_match_candidates(variants))),
        "node",
        "left",
    )
    clustered = checkpoint_to_parquet(
        clustered.withColumn("group", coalesce("group", "node"))
    )
    resolved = checkpoint_to_parquet(with_canonical_group(clustered))
    completeness = sum(
        col("form")[field].isNotNull().cast("int") for field in PLACE_FIELDS
    )
    ranking_key = struct(completeness, "uses", bitwise_not("oldest"))
    places = (
        resolved.groupBy("home", "form")
        .agg(F.sum("uses").alias("uses"), F.min("node").alias("oldest"))
        .groupBy("home")
        .agg(F.min("oldest"), F.sum("uses"), max_by("form", ranking_key))
        .toDF("home", "place_id", "place_addresses", "standard")
    )
    matched = lookup(resolved, places, "home").select(
        "spelling",
        "place_id",
        "place_addresses",
        "standard.*",
        col("form").eqNullSafe(col("standard")).alias("is_standard"),
    )
    address_keys = keyed_addresses.select("address_id", "order_id", "spelling")
    return lookup(address_keys, matched, "spelling").drop("spelling")


def recipient_address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shipping addresses to places, tolerating typos, abbreviations and delivery notes."""
    return match_places(Shop(spark, data_dir).addresses)
