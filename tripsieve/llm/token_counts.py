"""Count tokens per document without storing the tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.bpe import ENCODING_BYTES, BytePairEncoder
from tripsieve.llm.corpus import make_text_udf


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``n_tokens`` columns, computed over the full ``text`` without a shuffle.

    No special tokens are added, and one that appears in a text counts as a single token. Null and empty texts have
    zero bytes and tokens. All rows are preserved, including duplicates. The tokenizer file only needs to exist
    where the job is submitted.
    """
    encoder = BytePairEncoder(tokenizer_path)
    count_tokens = make_text_udf(
        docs.sparkSession, encoder, BytePairEncoder.count, "long", ENCODING_BYTES
    )
    text = F.col("text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_tokens(text)})
