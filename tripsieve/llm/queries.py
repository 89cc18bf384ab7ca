"""Queries that run the corpus operators with production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.dataset import Dataset
from tripsieve.llm.corpus import in_fold, tokenizer_file
from tripsieve.llm.decontamination import contamination_report
from tripsieve.llm.language import fit_language_model, with_language
from tripsieve.llm.lattice import PieceModel
from tripsieve.llm.likelihood import score_likelihood
from tripsieve.llm.packing import pack_documents
from tripsieve.llm.search import quantize, top_inner_products
from tripsieve.llm.similarity_join import find_similar_documents
from tripsieve.llm.token_counts import with_token_counts
from tripsieve.llm.toxicity import fit_toxicity_model, with_toxicity
from tripsieve.llm.urls import (
    UrlRule,
    fit_url_model,
    longest_matching_rule,
    classify_urls,
)
from tripsieve.llm.warc import read_archives, write_archives
from tripsieve.sources.scratch import scratch_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each record. A corrupt record fails the query.

    Size and SHA-256 refer to the full payload, which a revisit record declares in its headers but does not contain.
    """
    records = read_archives(
        write_archives(
            Dataset(spark, sf_dir).as_stored("pages"), scratch_folder(spark, "warc")
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.col("http_fields")["content-length"].cast("long")
    declared_digest = F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1)
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "problem", "offset", "path")
    )
    return records.select(
        "page_id",
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        F.when(F.col("problem").isNull(), F.col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        "refers_to",
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log probability under the subword lattice and add-one models, holding out a seventh."""
    held_out = in_fold(2, 7)
    piece_model = PieceModel.from_file(tokenizer_file(PIECE_VOCABULARY))
    scores = score_likelihood(
        Dataset(spark, sf_dir).as_stored("documents"),
        piece_model,
        is_training=~held_out,
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five others with the highest integer inner product."""
    embeddings = Dataset(spark, sf_dir).as_stored("embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram with at most two mismatched words, or an entire short item."""
    dataset = Dataset(spark, sf_dir)
    return contamination_report(
        dataset.as_stored("documents"), dataset.as_stored("benchmark")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = Dataset(spark, sf_dir).as_stored("pages")
    labelled = pages.select(
        "url",
        (longest_matching_rule(F.col("url"), URL_RULES)["verdict"] == "block").alias(
            "blocked"
        ),
    )
    classified = classify_urls(pages, fit_url_model(labelled), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_similar_documents(Dataset(spark, sf_dir).as_stored("documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = Dataset(spark, sf_dir).as_stored("documents")
    held_out = in_fold(0, 5)
    predictions = with_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = with_token_counts(
        Dataset(spark, sf_dir).as_stored("documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels from training."""
    dataset = Dataset(spark, sf_dir)
    held_out = in_fold(0, 5)
    docs = dataset.as_stored("documents")
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, dataset.as_stored("labels").where(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        Dataset(spark, sf_dir).as_stored("documents"), tokenizer_file(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
