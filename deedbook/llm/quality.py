"""Quality rules recorded as a failure bitmask per document, using only built-in Spark functions.

Scanning text is expensive and evaluating rules is cheap, so `build_metrics_table` reads each text
once and stores its metrics with one bit per failed rule. Policies and ablations run on that small
table, so changing a policy never requires rescanning the corpus.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from deedbook.llm.tables import select_texts
from deedbook.sources.scratch import new_unique_path

WINDOW_WORDS = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each rule's failure condition over the metrics. Its position here is its bit index, which is
# persisted in metrics tables: append new rules, and add a new rule to change a threshold.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "10 * n_capitals > 3 * n_letters",
    "many_exclamations": "5 * n_exclamations > n_words",
    "small_vocabulary": "n_distinct_words < 2 * sqrt(n_words) AND n_words >= 20",
    "mostly_bullets": "10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "placeholder_text": "n_placeholders > 0",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    bits = {name: 1 << position for position, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` of the `minor` rules."""

    version: str
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = bit_count(failures.bitwiseAND(rule_bitmask(self.minor)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    "prose-1",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "few_letters",
        "shouting",
        "small_vocabulary",
    ),
    minor=(
        "repeated_lines",
        "short_words",
        "long_words",
        "many_exclamations",
        "mostly_bullets",
        "cut_off_lines",
        "placeholder_text",
    ),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy("strict-1", tuple(RULES))


def _count_matching_chars(char_class: str) -> Column:
    """Count the characters in `text` that match a regex character class."""
    return length("text") - length(regexp_replace("text", f"[{char_class}]+", ""))


def _count_matching_lines(pattern: str) -> Column:
    return size(F.filter("lines", lambda line: line.rlike(pattern)))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by n-grams that repeat within the text.

    Sorting the n-gram hashes makes duplicates adjacent, which keeps long texts at O(n log n).
    Most texts have no repeats and skip the sort.
    """
    column_exprs = {
        "windows": f"""transform(
            slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0)),
            (word, i) -> xxhash64(slice(words, i + 1, {WINDOW_WORDS})))""",
        "by_hash": """IF(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (hash, i) -> named_struct('hash', hash, 'start', i))))""",
        "starts": """sort_array(filter(by_hash, (entry, i) ->
            entry.hash IN (get(by_hash, i - 1).hash, get(by_hash, i + 1).hash)).start)""",
        "n_repeat_words": f"""aggregate(
            transform(starts, (start, i) -> least({WINDOW_WORDS}, get(starts, i + 1) - start)),
            0, (total, covered) -> total + covered)""",
    }
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the metrics used by the rules. All are 0 for a null or empty text.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
    """
    tokenized_df = select_texts(docs).withColumns(
        {
            "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matching_chars(r"#*$%\&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_letters": _count_matching_chars(r"\p{L}\p{M}"),
        "n_capitals": _count_matching_chars(r"\p{Lu}"),
        "n_exclamations": _count_matching_chars("!"),
        "n_bullet_lines": _count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": _count_matching_lines(r"(\.\.\.|…)\s*+$"),
        "n_placeholders": regexp_count("text", lit("(?i)lorem ipsum")),
    }
    metric_cols = [
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    ]
    return _with_repeat_words(tokenized_df).select("doc_id", *metric_cols)


def evaluate_rules(metrics_df: DataFrame) -> DataFrame:
    """Add or recompute the `failures` bitmask. Pass a stored metrics table to backfill new rules."""
    bit_exprs = (
        f"IF({condition}, {rule_bitmask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failures", expr(" | ".join(bit_exprs)))


def build_metrics_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write one row of metrics and `failures` per input row, and return the written table.

    If `path` is omitted, the table is written to the shared checkpoint directory.
    """
    spark = docs.sparkSession
    path = path or new_unique_path(spark, "quality-ledger")
    metrics_df = evaluate_rules(compute_metrics(docs))
    metrics_df.write.parquet(path)
    return spark.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add the `kept` flag and a `policy` column holding the policy version."""
    is_kept = policy.keeps(col("failures"))
    return metrics_df.withColumns({"kept": is_kept, "policy": lit(policy.version)})


def rule_names(failures: Column) -> Column:
    """Decode a `failures` bitmask into an array of rule names."""
    name_cols = [
        when(failures.bitwiseAND(rule_bitmask([name])) != 0, name) for name in RULES
    ]
    return array_compact(array(*name_cols))


def ablate_rules(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and the documents and words regained without it.

    `always_with` lists the other rules failed by every document that fails this one, which reveals
    redundant rules. Documents are pre-aggregated by bitmask, which has few distinct values.
    """
    bitmask_counts_df = metrics_df.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = col("failures")
    rule_bit = expr("shiftleft(1L, position)")
    fails_rule = failures.bitwiseAND(rule_bit) != 0
    other_failures = failures.bitwiseAND(bitwise_not(rule_bit))
    is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        bitmask_counts_df.select(
            "*", posexplode(lit(list(RULES))).alias("position", "rule")
        )
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("failing_documents"),
            sum_if("documents", is_regained).alias("regained_documents"),
            sum_if("words", is_regained).alias("regained_words"),
            rule_names(bit_and(when(fails_rule, other_failures))).alias("always_with"),
        )
    )
