"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz et al. 2004), in pure Spark SQL.

Very common terms are not discriminative, and very rare ones are mostly typos and serial numbers. A
fingerprint hashes a text's sorted, distinct mid-frequency terms: once for the full lexicon, then once for
each of many random subsets of it. An edit only changes the digests of subsets that contain an edited term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm.batches import repartition_corpus, sanitize_text_column
from daybook.operators.joins import broadcast_if_small
from daybook.scratch import stage

# (b, n): n subsets, each sampling 1 / 2**b of the lexicon. Large subsets distinguish nearly identical
# texts, while some of the small ones still match after half of a text has changed.
SUBSETS = ((3, 4), (6, 20), (9, 32))

_DIGEST_MASK = 0xFFFFFF


def _extract_terms() -> Column:
    """Extract the distinct lowercase alphanumeric terms from the text column."""
    return array_distinct(
        regexp_extract_all(lower(sanitize_text_column()), lit(r"[\p{L}\p{N}]+"), 0)
    )


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 10.0, seed: int = 0
) -> DataFrame:
    """Return a 64-bit hash (``term``) and a random ``code`` for each term within the inclusive IDF range.

    IDF is ln(total rows / rows containing the term), including null and duplicate rows. Regardless of
    corpus size, the lexicon has at most exp(``max_idf``) times as many terms as an average text.
    """
    idf = ln(lit(docs.count()) / col("count"))
    terms = repartition_corpus(docs.select("text")).select(
        explode(_extract_terms()).alias("term")
    )
    terms_in_range = (
        terms.groupBy(xxhash64("term").alias("term"))
        .count()
        .where(idf.between(min_idf, max_idf))
    )
    return stage(
        terms_in_range.select("term", F.hash("term", lit(seed)).alias("code"))
    ).rows


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: Sequence[tuple[int, int]] = SUBSETS,
) -> DataFrame:
    """Return each row's ``keys``, the lexicon term count of its full text (``n_terms``) and its ``fingerprint``.

    A fingerprint is a dot-separated list of hex digests, with 0 for a subset that contains none of the
    text's terms. Identical texts have identical fingerprints. A text with no lexicon terms, such as a null
    or empty one, falls back to a hash of the full text and so matches only exact duplicates. Keys may be
    null, and rows are deduplicated on keys and text. Other columns are ignored.

    If the lexicon fits within the broadcast limit, the join is map-side. Only four bytes per term are then
    shuffled, never the text itself.
    """
    terms = docs.select(
        struct(*keys).alias("key"),
        xxhash64(sanitize_text_column()).alias("whole"),
        explode_outer(_extract_terms()).alias("term"),
    )
    key_aliases = {f"key_{i}": name for i, name in enumerate(keys)}
    doc_codes = (
        terms.select(
            *(terms.key[name].alias(alias) for alias, name in key_aliases.items()),
            "whole",
            "term",
        )
        .withColumn("term", xxhash64("term"))
        .join(broadcast_if_small(lexicon), "term", "left")
        .groupBy(*key_aliases, "whole")
        .agg(sort_array(array_distinct(collect_list("code"))).alias("codes"))
    )
    # Each subset size uses its own bit field of the term's code. The field's value selects the term's subset, if any.
    digests = ["hex(if(size(codes) > 0, xxhash64(codes), whole))"]
    shift = 0
    for level, (bits, count) in enumerate(subsets):
        if count > 2**bits or shift + bits > 32:
            raise ValueError(
                "subsets of one size must not overlap, and all sizes together have 32 bits"
            )
        subset_expr, shift = (
            f"(shiftright(code, {shift}) & {2**bits - 1})",
            shift + bits,
        )
        doc_codes = doc_codes.withColumn(
            f"level_{level}", expr(f"filter(codes, code -> {subset_expr} < {count})")
        )
        subset_codes = (
            f"filter(level_{level}, code -> {subset_expr} = {i})" for i in range(count)
        )
        digests += [
            f"hex((hash({codes}) ^ hash(array())) & {_DIGEST_MASK})"
            for codes in subset_codes
        ]
    return doc_codes.select(
        *(col(alias).alias(name) for alias, name in key_aliases.items()),
        size("codes").alias("n_terms"),
        expr(f"concat_ws('.', {', '.join(digests)})").alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching digests in two fingerprints, ignoring subsets empty in both."""
    matches = zip_with(
        split(left, r"\."),
        split(right, r"\."),
        lambda x, y: when((x != "0") | (y != "0"), (x == y).cast("int")),
    )
    return aggregate(
        array_compact(matches),
        array(lit(0), lit(0)),
        lambda acc, x: array(acc[0] + x, acc[1] + 1),
        lambda acc: try_divide(acc[0], acc[1]),
    )
