"""Pipeline that turns raw documents into the token IDs for one training epoch.

Each stage consumes the previous stage's output and is materialised to the shared checkpoint
directory before the next one starts. All stages but the last preserve their input columns. Every
stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from deedbook.llm import mixing
from deedbook.llm.jaccard.join import drop_near_duplicates
from deedbook.llm.language.fusion import filter_by_language
from deedbook.llm.language.text_model import fit_text_model
from deedbook.llm.queries import RANKS_FILE
from deedbook.llm.secret_scan.scan import redact_secrets
from deedbook.llm.tables import read_corpus
from deedbook.llm.tokens import bpe
from deedbook.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from deedbook.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null and empty texts, and any not confidently identified as a corpus language."""
    return filter_by_language(docs, fit_text_model(read_corpus(spark, sf_dir)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Repeats keep their `doc_id`."""
    return mixing.mix_sources(docs, mixing.tempered_weights(), numbered=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row of the mixture, returning `doc_id`, `ids` and `n_tokens`."""
    encoded = bpe.encode(docs, Vocabulary.from_file(resolve_tokenizer_path(RANKS_FILE)))
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
