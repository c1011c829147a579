"""Find strings at edit distance 1 without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    lower,
    overlay,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfwright.operators.joins import lookup
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import checkpoint_to_parquet

BLOCK_LENGTH = 128
# For up to this many texts, pairwise comparison is cheaper than shuffling all their typo keys.
MAX_PAIRWISE_TEXTS = 256

_INSERT = "i"
_DELETE = "d"
_REPLACE = "r"
_SWAP = "s"


def find_one_edit_neighbours(
    texts: DataFrame, words: DataFrame, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return the `neighbours` count and `smallest` match for each `text` one edit from a `word`.

    Both inputs must be distinct and are read twice, and no text may itself be a word. An edit
    inserts, deletes or replaces one code point, so the two strings become equal after deleting one
    code point from the word, the text or both. The result is a deletion signature, and a text
    shares exactly one with each neighbour.

    Strings are first split into blocks, and a block is expanded only if the other input has a
    string that is identical outside it. This avoids quadratic cost on very long strings.
    """
    text_blocks = _split_into_blocks(texts, _DELETE, block_length)
    word_blocks = _split_into_blocks(words, _INSERT, block_length)
    signature_stats = (
        _build_deletion_signatures(word_blocks, text_blocks, block_length)
        .groupBy("rest", "context", "position")
        .agg(count("*").alias("neighbours"), F.min("word").alias("smallest"))
    )
    return (
        _build_deletion_signatures(text_blocks, word_blocks, block_length)
        .join(signature_stats.hint("merge"), ["rest", "context", "position"])
        .groupBy("text")
        .agg(
            F.sum("neighbours").alias("neighbours"), F.min("smallest").alias("smallest")
        )
    )


def with_typo_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one row per typo key (`slip`) of its `text`.

    Texts share a key only if they are one typo apart: a deletion, insertion, substitution or
    adjacent transposition. A key encodes the position and the surrounding text, so different typos
    never collide. Uppercase letters mark characters that must not be edited, and otherwise match
    their lowercase forms. To scale to any length, a text is split into blocks of about the square
    root of its length, and the text outside each block is hashed.
    """
    text, edit, start, position = map(col, ("text", "_edit", "_start", "_place"))
    width = when(edit == _INSERT, 0).when(edit == _REPLACE, 1).otherwise(2)
    num_positions = F.length(text) + 1 - width
    step = greatest(sqrt(num_positions).cast("int"), lit(BLOCK_LENGTH))
    surrounding = lower(concat(left(text, start), substr(text, start + step + width)))
    block = col("_block")
    other_cols = [name for name in df.columns if name != "text"]
    return (
        df.withColumn("_edit", explode(lit([_INSERT, _REPLACE, _SWAP])))
        .filter(num_positions > 0)
        .withColumn("_start", explode(sequence(lit(0), num_positions - 1, step)))
        .select(
            *other_cols,
            edit,
            concat_ws(
                " ", start, when(surrounding != "", sha2(surrounding, 256))
            ).alias("_context"),
            substr(text, start + 1, step + width - 1).alias("_block"),
        )
        .withColumn("_place", explode(sequence(lit(1), F.length(block) + 1 - width)))
        .filter(_is_typo_position(block, position, width))
        .select(
            *other_cols,
            _build_typo_key(col("_context"), block, position, width).alias("slip"),
        )
    )


def with_shared_typo_keys(
    df: DataFrame, max_pairwise_texts: int = MAX_PAIRWISE_TEXTS
) -> DataFrame:
    """Prune `with_typo_keys` so that texts one typo apart in a `block` still share a `slip`.

    A text has three typo keys per character, and very few are shared. In a block of up to
    `max_pairwise_texts` short texts, only one key is kept per matching pair. Larger blocks are
    first split by text prefix and suffix, and only groups that are still large get all their keys.
    `max_pairwise_texts` doesn't affect which texts match. Texts must be distinct within a block,
    and `df` is read several times.
    """
    block_keys, oversized_df = _pairwise_typo_keys(
        df.withColumn("_part", xxhash64("block")), max_pairwise_texts
    )
    affix_hashes = array(
        *[xxhash64("block", affix) for affix in _prefix_suffix_keys(_fold_case("text"))]
    )
    oversized_df = repartition_without_coalescing(
        checkpoint_to_parquet(oversized_df), "block", "text"
    ).withColumn("_part", explode(affix_hashes))
    subgroup_keys, oversized_df = _pairwise_typo_keys(oversized_df, max_pairwise_texts)
    fallback_keys = with_typo_keys(
        repartition_without_coalescing(oversized_df, "block", "text").distinct()
    )
    return block_keys.unionByName(subgroup_keys).unionByName(fallback_keys)


def _pairwise_typo_keys(
    df: DataFrame, max_pairwise_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the typo keys shared by pairs in each small `_part`, and the rows of all other parts."""
    is_large = (count("*") > max_pairwise_texts) | (
        F.max(F.length("text")) >= BLOCK_LENGTH
    )
    large_groups = checkpoint_to_parquet(
        df.groupBy("_part").agg(is_large.alias("_large")).filter("_large")
    )
    small_group_rows = lookup(df, large_groups, "_part", "left_anti")
    left_text = _fold_case("one.text")
    right_text = _fold_case("other.text")
    is_anagram = sort_array(split(left_text, "")) == sort_array(split(right_text, ""))
    join_conditions = [
        col("one._part") == col("other._part"),
        col("one.block") == col("other.block"),
        col("one.text") < col("other.text"),
        levenshtein(left_text, right_text, 2) >= 0,
        (levenshtein(left_text, right_text, 1) >= 0) | is_anagram,
    ]
    shared_keys = array_intersect(
        _typo_key_array(col("one.text")), _typo_key_array(col("other.text"))
    )
    typo_keys = (
        small_group_rows.alias("one")
        .join(small_group_rows.alias("other").hint("merge"), join_conditions)
        .withColumn("slip", explode(F.slice(shared_keys, 1, 1)))
        .select(inline(array(struct("one.*"), struct("other.*"))), "slip")
    )
    return typo_keys.drop("_part", "text"), lookup(
        df, large_groups, "_part", "left_semi"
    ).drop("_part")


def _prefix_suffix_keys(text: Column) -> list[Column]:
    """Return prefix and suffix blocking keys. Texts one typo apart share at least one of them.

    The shared key is sized for the shorter of the two texts. A one-character gap separates prefix
    and suffix, so even a transposition can't affect both.
    """
    keys = []
    for length in (F.length(text), F.length(text) - 1):
        prefix_length = ((length - 1) / 2).cast("int")
        keys.append(concat_ws("<", length, left(text, prefix_length)))
        keys.append(concat_ws(">", length, right(text, length - 1 - prefix_length)))
    return keys


def _fold_case(col_name: str) -> Column:
    """Lowercase a column and normalize sigma, the only letter with context-dependent lowercasing."""
    return replace(lower(col_name), lit("ς"), lit("σ"))


def _typo_key_array(text: Column) -> Column:
    """Return the keys of `with_typo_keys` as an array, for a text shorter than `BLOCK_LENGTH`."""

    def build_keys_for_width(width: Column) -> Column:
        positions = sequence(lit(1), F.length(text) + 1)
        positions = F.filter(
            positions, lambda position: _is_typo_position(text, position, width)
        )
        return transform(
            positions, lambda position: _build_typo_key(lit(0), text, position, width)
        )

    return concat(*[build_keys_for_width(lit(width)) for width in (0, 1, 2)])


def _is_typo_position(block: Column, position: Column, width: Column) -> Column:
    edited_chars = substr(block, position, width)
    return (F.length(edited_chars) == width) & (edited_chars == lower(edited_chars))


def _build_typo_key(
    context: Column, block: Column, position: Column, width: Column
) -> Column:
    edited_chars = substr(block, position, width)
    swap_key = when(width == 2, least(edited_chars, reverse(edited_chars))).otherwise(
        ""
    )
    surrounding = lower(overlay(block, lit(""), position, width))
    return concat_ws("/", context, position, swap_key, surrounding)


def _split_into_blocks(
    strings: DataFrame, shortening_edit: str, block_length: int
) -> DataFrame:
    """Return a row per string, `edit` type and `block`, with the `context` a match must share."""
    (col_name,) = strings.columns
    string, start = col(col_name), col("start")
    num_deleted = col("edit").isin(_REPLACE, shortening_edit).cast("int")
    remaining_length = F.length(string) - num_deleted
    prefix = left(string, start)
    surrounding = concat(prefix, substr(string, start + block_length + num_deleted + 1))
    digest = when(surrounding != "", sha2(surrounding, 256))
    context = concat_ws(" ", "edit", remaining_length, start, digest)
    return (
        repartition_without_coalescing(strings, col_name)
        .withColumn("edit", explode(lit([_INSERT, _DELETE, _REPLACE])))
        .filter(remaining_length >= 0)
        .withColumn(
            "start", explode(sequence(lit(0), remaining_length, lit(block_length)))
        )
        .select(
            col_name,
            "edit",
            num_deleted.alias("lost"),
            context.alias("context"),
            right(prefix, lit(1)).alias("previous"),
            substr(string, start + 1, block_length + num_deleted).alias("block"),
        )
    )


def _build_deletion_signatures(
    blocks: DataFrame, other_blocks: DataFrame, block_length: int
) -> DataFrame:
    """Generate deletion signatures for each block whose `context` appears in `other_blocks`.

    A replacement must be at the same position on both sides. For other edits, only the first
    character in a run of equal ones is deleted, since the rest would give the same signature.
    """
    block, position = col("block"), col("place")
    is_replacement = col("edit") == _REPLACE
    no_deletion = col("lost") == 0
    last_position = when(no_deletion, 1).otherwise(
        least(F.length(block), lit(block_length))
    )
    prev_char = when(position == 1, col("previous")).otherwise(
        substring(block, position - 1, 1)
    )
    return (
        lookup(
            blocks, other_blocks.select("context").distinct(), "context", "left_semi"
        )
        .withColumn("place", explode(sequence(lit(1), last_position)))
        .filter(
            no_deletion | is_replacement | (substring(block, position, 1) != prev_char)
        )
        .select(
            blocks.columns[0],
            "context",
            when(is_replacement, position).otherwise(0).alias("position"),
            overlay(block, lit(""), position, "lost").alias("rest"),
        )
    )
