"""Queries that run the corpus operators with production settings on a folder of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from deedbook.llm import backoff, mixing, quality
from deedbook.llm.jaccard.join import jaccard_join
from deedbook.llm.language.evidence import (
    extract_document_evidence,
    extract_page_evidence,
)
from deedbook.llm.language.fusion import identify_languages, is_accepted
from deedbook.llm.language.text_model import fit_text_model
from deedbook.llm.secret_scan.scan import find_secrets
from deedbook.llm.tables import read_corpus
from deedbook.llm.tokens import bpe
from deedbook.llm.tokens.files import read_token_files, write_token_files
from deedbook.llm.tokens.pretrained import PretrainedTokenizer
from deedbook.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from deedbook.llm.toxicity.scoring import score_toxicity
from deedbook.llm.toxicity.training import fit_toxicity
from deedbook.sources.scratch import new_unique_path

TOXICITY_THRESHOLD = 0.7
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN_ID = 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, folder)
    model = fit_toxicity(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
        size("clauses").alias("n_clauses"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, failed rules and result under the prose policy."""
    return quality.apply_policy(
        quality.build_metrics_table(read_corpus(spark, folder))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words that would be regained by removing each quality rule."""
    return quality.ablate_rules(quality.build_metrics_table(read_corpus(spark, folder)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_corpus(spark, folder), mixing.tempered_weights())


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page (by `page_id`) and plain document (by `doc_id`)."""
    docs = read_corpus(spark, folder)
    page_evidence = extract_page_evidence(read_corpus(spark, folder, "pages"))
    evidence = page_evidence.unionByName(
        extract_document_evidence(docs), allowMissingColumns=True
    )
    identified_df = identify_languages(
        evidence, ["doc_id", "page_id"], fit_text_model(docs)
    )
    return identified_df.withColumn("kept", is_accepted())


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(RANKS_FILE))
    return bpe.round_trip(read_corpus(spark, folder), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff.score_against_rest(read_corpus(spark, folder))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    path = new_unique_path(spark, "token-files")
    tokenizer = PretrainedTokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    write_token_files(read_corpus(spark, folder), path, tokenizer, END_TOKEN_ID)
    tokenized_df = read_token_files(spark, path)
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(read_corpus(spark, folder))
