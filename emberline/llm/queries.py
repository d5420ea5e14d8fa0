"""Queries that run each corpus operator with production parameters on a directory of Parquet tables.

The queries report counts and digests. Use the operators directly to get texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit, size

from emberline.llm import (
    decontamination,
    likelihood,
    line_templates,
    near_duplicates,
    packing,
    personal_data,
    token_files,
    toxicity,
    url_rules,
)
from emberline.llm.tokens import vocabulary_file
from emberline.llm.toxicity import ToxicityModel
from emberline.operators.relational import create_local_table
from emberline.runtime import new_scratch_path, get_shuffle_partitions

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PIECE_VOCABULARY = "piece_bpe_32k.model"

# (number of folds, index of the held-out fold)
TOXICITY_FOLD = (4, 2)
LIKELIHOOD_FOLD = (10, 0)

# (host, path prefix, verdict)
URL_LIST = (
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning single-file input since it may have only one row group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        docs.repartition(get_shuffle_partitions(spark))
        if len(docs.inputFiles()) == 1
        else docs
    )


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out(*TOXICITY_FOLD)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction and nearest labelled example."""
    docs = read_documents(spark, data_dir)
    return toxicity.score_toxicity(
        docs, fit_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("evidence").alias("n_neighbours"),
        expr("size(filter(evidence, e -> e.toxic = 1))").alias("n_toxic_neighbours"),
        get("evidence.doc_id", 0).alias("nearest_example"),
        get("evidence.cosine", 0).alias("nearest_cosine"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is the one kept."""
    return near_duplicates.find_near_duplicate_classes(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and digest after removing recurring lines."""
    line_count_expr = r"length(text) - length(replace(text, '\n')) + int(text != '')"
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    cleaned = line_templates.drop_recurring_lines(
        docs.withColumn("n_lines", expr(line_count_expr))
    )
    return cleaned.selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        f"bigint({line_count_expr}) AS n_kept_lines",
        "bigint(length(text)) AS n_kept_chars",
        "sha2(text, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, counts per kind and a digest of its seed spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    seed_spans = f"filter(spans, s -> s.kind != '{personal_data.DISCOVERED_KIND}')"
    *seed_count_exprs, discovered_count_expr = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in personal_data.KINDS
    )
    return personal_data.find_personal_data(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *seed_count_exprs,
        f"sha2({serialize_spans(seed_spans)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        discovered_count_expr,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2,048 tokens."""
    docs = read_documents(spark, data_dir)
    pieces = packing.split_into_pieces(
        docs, vocabulary_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark n-grams and a digest of matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, vocabulary_file(FILE_TOKENIZER), FILE_END_ID
    )
    tokenized = token_files.read_token_files(spark, output_dir)
    return tokenized.withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(*LIKELIHOOD_FOLD)
    model = likelihood.fit_language_model(
        docs.filter(~held_out), vocabulary_file(PIECE_VOCABULARY)
    )
    return likelihood.score_likelihood(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from its verdicts."""
    url_list = create_local_table(
        spark, URL_LIST, "host string, path string, verdict string"
    )
    return url_rules.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), url_list
    )
