"""Token counts of whole texts, with a stored cache keyed by content and tokenizer digests."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE = "tokenizer string, digest string, n_tokens bigint"


def token_encoder(definition: str, ranks: bytes | None) -> Callable[[str], Sequence[int]]:
    """A function from a text to its tokens.

    Merging by ranks gives the same tokens as the definition at a fifth of the time.  Texts that
    hold the string of a special token, or that the faster library refuses, go by the definition.
    """
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(definition)
    special = [t.content for t in exact.get_added_tokens_decoder().values()]
    plain = lambda text: exact.encode(text, add_special_tokens=False).ids
    if ranks is None:
        return plain
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> Sequence[int]:
        if any(s in text for s in special):
            return plain(text)
        try:
            return fast.encode_to_numpy(text)
        except ValueError:
            return plain(text)

    return encode


def tokenizer_files(tokenizer: str, ranks: str | None) -> tuple[str, bytes | None]:
    """Contents of a tokenizer definition and, if given, of its rank file."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    if not ranks:
        return definition, None
    with open(ranks, "rb") as f:
        return definition, f.read()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, ranks: str | None = None) -> DataFrame:
    """`docs` with `n_bytes` (UTF-8) and `n_tokens` of `text`; null counts as empty.

    `tokenizer` is the path of a tokenizer definition in JSON on this machine; no special tokens
    are added, and nothing is cut.  `ranks` may name the same byte-level vocabulary as a rank
    file, which makes counting faster.  `cache` is a folder that all executors share: counts of
    texts seen before, with the same tokenizer, are read from it, only distinct new texts are
    encoded, and their counts are appended.  All columns stay, but for earlier ones of these two names.
    """
    spark = docs.sparkSession
    definition, merges = tokenizer_files(tokenizer, ranks)
    version = hashlib.sha256(definition.encode()).hexdigest()
    parts = spark.sparkContext.broadcast((definition, merges))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = None
        for batch in batches:
            tokens_of = tokens_of or token_encoder(*parts.value)
            tokens = [len(tokens_of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.int64())], ["digest", "n_tokens"])

    known = lambda: spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.md5(text).alias("digest"), text.alias("text"))
    try:
        texts = texts.join(known().select("digest"), "digest", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    counted = texts.distinct().mapInArrow(encode, "digest string, n_tokens bigint")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = known().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    keyed = docs.drop("n_tokens").withColumns({"_digest": F.md5(text), "n_bytes": F.octet_length(text).cast("bigint")})
    return keyed.join(counts.withColumnRenamed("digest", "_digest"), "_digest").drop("_digest")
