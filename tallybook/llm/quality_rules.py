"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that policies (named, versioned sets of rules)
are applied later by masking bits, and the effect of leaving a rule out is
counted from the bits without reading a text again. Everything is a built-in
expression over one row: no shuffle, and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import WORD_PATTERN

WINDOW = 5  # words in a repeated window

# Rules in bit order; a document fails a rule where its condition holds. Thresholds
# follow the published filters for web text (share of symbols, of repeated lines and
# windows, of capitals, mean word length).
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars > 20 * n_words",
    "shouting": "10 * n_capitals > 4 * word_chars",
}

# Policies by name; a changed set of rules gets a new name, and old ones stay.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_windows"],
    "web-1": list(RULES),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals"]


def policy_mask(policy: str) -> int:
    return sum(1 << bit for bit, name in enumerate(RULES) if name in POLICIES[policy])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measurements of each whole text as a struct column `_m`.

    A null text measures as an empty one. n_lines counts lines holding a word,
    n_dup_lines those equal to an earlier one, and n_repeat_words the words
    inside five-word windows that occur twice or more. Windows are compared by
    64-bit hashes within their own text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Splitting at one plain character is much faster than at a pattern.
    words = F.array_remove(F.split(F.regexp_replace(whole, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD_PATTERN))
    counted = (docs.withColumn("_words", words).withColumn("_lines", lines)
               .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    n = F.size("_words")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<bigint>"))
    joined = F.array_join("_words", "")
    counted = counted.select(
        *docs.columns, windows.alias("_windows"),
        F.struct(n.cast("long").alias("n_words"),
                 F.length(joined).cast("long").alias("word_chars"),
                 F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                 F.size("_lines").cast("long").alias("n_lines"),
                 (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
                 .alias("n_dup_lines"),
                 F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long")
                 .alias("n_capitals"),
                 ).alias("_counts"))
    # Only texts with a window that occurs twice are sorted to find where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = counted.withColumn("_placed", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = F.col("_placed")
    twice = F.filter(at, lambda x, k: (
        F.coalesce(F.get(at, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(at, k + 1)["h"] == x["h"], F.lit(False))))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["total"] + WINDOW - F.greatest(acc["end"] - i, F.lit(0))).alias("total"),
            (i + WINDOW).alias("end")),
        lambda acc: acc["total"])
    c = F.col("_counts")
    return placed.select(*docs.columns, F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        F.coalesce(c["n_symbols"], F.lit(0)).alias("n_symbols"), c["n_lines"].alias("n_lines"),
        c["n_dup_lines"].alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.coalesce(c["n_capitals"], F.lit(0)).alias("n_capitals")).alias("_m"))


def failure_bits() -> Column:
    """One bit per failed rule, over the measurement columns."""
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0))
    return bits


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and `fail_bits`.

    Empty and null texts have zero words and fail `few_words`. Repeated rows get
    a row each. Other columns are not read.
    """
    own = docs.select(F.col(id_column), F.col(text).alias("text"))
    return (measure(own).select(id_column, "_m.*").select("*", failure_bits().alias("fail_bits")))


def passes(bits: Column, policy: str) -> Column:
    return bits.bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_passing(docs: DataFrame, policy: str = "web-1", text: str = "text") -> DataFrame:
    """The documents that pass `policy`, with their own columns unchanged.

    Rows are let through by a generator of zero or one row: a filter would be
    pushed below the measurements and evaluate them once per condition.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                      F.col(text).alias("text"))
    measured = measure(row).select("_row", "_m.*").select("_row", failure_bits().alias("_bits"))
    return measured.select(F.inline(F.when(passes(F.col("_bits"), policy), F.array("_row"))))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of `policy`: documents failing it, failing nothing else, and kept
    by the policy without it. Documents are first counted by their bits, of which
    there are few, so only those counts are expanded by rule."""
    mask = policy_mask(policy)
    counts = (ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits"))
              .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, name in enumerate(RULES) if name in POLICIES[policy]])
    bit = F.col("bit")
    n = F.col("n")
    return (counts.select("bits", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, n).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == bit, n).otherwise(0)).alias("failing_only_this"),
                 F.sum(F.when((F.col("bits") == bit) | (F.col("bits") == 0), n).otherwise(0))
                 .alias("kept_without_it")))
