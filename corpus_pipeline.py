"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. Every stage except the
last preserves the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.llm.corpus import tokenizer_file
from tripsieve.llm.decontamination import drop_contaminated
from tripsieve.llm.language import fit_language_model, filter_by_language
from tripsieve.llm.packing import pack_documents
from tripsieve.llm.queries import PACKING_TOKENIZER
from tripsieve.llm.similarity_join import drop_near_duplicates
from tripsieve.llm.toxicity import drop_toxic, fit_toxicity_model
from tripsieve.session import build_session
from tripsieve.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on the corpus and drop documents without a confident prediction."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, Dataset(spark, sf_dir).as_stored("labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).as_stored("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1024-token sequences, returning the document chunks with their token IDs."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("language_id", identify_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch directory."""
    docs = Dataset(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
