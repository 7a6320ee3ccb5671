"""Turn raw documents into packed training sequences using the ``cartcast.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the input table folder. All but
the last preserve their input columns, regardless of name. Null text is treated as empty, null and
duplicate IDs are allowed, and empty input produces empty output. No stage truncates text, whatever
its length; only packing splits documents, and it keeps every chunk.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartcast.llm import exact_dedup, packing, pii, quality, simhash
from cartcast.llm.queries import PACKING_END_ID, TOKENIZER
from cartcast.llm.stages import run_stages
from cartcast.llm.tables import read_corpus_table
from cartcast.llm.tokens import tokenizer_path
from cartcast.session import build_session
from cartcast.sources.folders import exists


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using heuristic rules and a tree model trained on ``labels``."""
    model = quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    redacted = pii.redact_personal_data(docs, pii.fit_pii_model(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 4,096-token sequence."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    If ``work_folder`` is set, results are kept there and an interrupted run resumes from them.
    """
    return run_stages(spark, sf_dir, STAGES, work_folder)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "inputs", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--work", help="a folder that keeps each stage's result, for resuming"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    chunks = run(spark, args.inputs, args.work)
    packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
