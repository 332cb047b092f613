"""Queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import pieces, token_files
from reeltally.llm.decontamination import find_overlap
from reeltally.llm.exact_dedup import ExactDeduplicator
from reeltally.llm.interpolated_lm import score_documents
from reeltally.llm.main_text import extract_main_text, fit_extractor
from reeltally.llm.near_dedup import cluster_near_duplicates
from reeltally.llm.tables import read_table, table_path, tokenizer_file
from reeltally.llm.toxicity import ToxicityModel, fit_toxicity
from reeltally.llm.url_filter import classify_urls
from reeltally.sources.scratch import new_folder
from reeltally.sources.tables import create_local_dataframe

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether its text round-trips."""
    documents = read_table(spark, data_dir, "documents")
    return pieces.encode(documents, tokenizer_file(PIECE_MODEL, tokenizer_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words overlapping benchmark passages, and the items matched, per document."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = output_dir or new_folder(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    token_files.write_texts(documents, output_dir, tokenizer_path, END_OF_DOCUMENT)
    tokenized = token_files.read_documents(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of the corpus, holding out one of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_documents(documents, is_training=_assign_fold(7) != 2).documents
    metric_cols = [
        name for name in scores.columns if name not in ("doc_id", "is_training")
    ]
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *metric_cols
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy. Reusing ``work_dir`` processes only new files."""
    work_dir = work_dir or new_folder(spark, "exact-dedup")
    deduplicator = ExactDeduplicator(spark, table_path(data_dir, "documents"), work_dir)
    groups = deduplicator.catch_up().groups()
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the ``held_out`` fold are not used to train."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = (_assign_fold(5) == 0).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents, holding out a fifth of the labels for testing."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
