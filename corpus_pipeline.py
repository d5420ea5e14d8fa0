"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage reads
the full output of the previous one, and all but the last preserve the ``documents`` schema,
including any extra columns. Null and empty texts pass the filters and are treated as duplicates of
each other, so one of them is packed as an end token. Repeated rows are also deduplicated. Empty
input produces no sequences.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from emberline.llm import (
    decontamination,
    line_templates,
    near_duplicates,
    packing,
    toxicity,
)
from emberline.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    fit_toxicity_model,
    read_corpus_table,
    read_documents,
)
from emberline.llm.tables import materialize_parquet
from emberline.llm.tokens import vocabulary_file
from emberline.runtime import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled examples."""
    model = fit_toxicity_model(spark, read_documents(spark, sf_dir), sf_dir)
    return toxicity.drop_toxic(docs, model)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep recurring lines only in their first document, so heavily duplicated text is not lost."""
    return line_templates.drop_recurring_lines(docs, keep_first=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of up to 2,048 16-bit token IDs, with its source documents."""
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER)
    pieces_df = packing.split_into_pieces(
        docs, tokenizer_file, PACKING_END_ID, id_bytes=2
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces_df))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session(), sys.argv[1]).write.parquet(sys.argv[2])
