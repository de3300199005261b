"""Byte-pair encoding and decoding of whole corpora through a word table.

The tokenizer encodes each white-space separated word by itself, so a text's ids
are those of its words in order. Spark counts the distinct words of the corpus;
the commonest ones, which make up nearly all of every text, are encoded once
each, their ids are joined to the vocabulary's pieces, and the finished table
is joined back to the texts by word and position inside the tasks. Its size is
bounded by ``common_words`` whatever the size of the corpus. Rarer words occur
so seldom that encoding them where they stand moves less data than joining
them; each is encoded once for the texts a task holds at a time.

Suits tokenizers that drop white space and have no decoder, so that decoding
joins the pieces by spaces. Strings that the tokenizer names as special tokens
become those tokens, as the tokenizer itself does it.

Rows: null and empty texts have no token and decode to the empty text. Repeated
rows get equal results.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duescope.llm.common import WHITE_SPACE, as_bytes, map_batches, stored

#: Longer words are never in the table, which keeps its size proven.
MAX_WORD_BYTES = 64


@lru_cache(maxsize=2)
def _loaded(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pieces(definition: str) -> dict[int, str]:
    return {i: piece for piece, i in _loaded(definition).get_vocab(with_added_tokens=True).items()}


def encode_words(definition: str, words: list[bytes]) -> list[list[int]]:
    """The ids of each word."""
    texts = [w.decode("utf-8", "replace") for w in words]
    return [e.ids for e in _loaded(definition).encode_batch_fast(texts, add_special_tokens=False)]


def decode(tokens: DataFrame, pieces: DataFrame, key: str) -> DataFrame:
    """``key`` and ``decoded`` for rows of a unique ``key`` and an array ``ids``:
    each id is joined to its row in ``pieces`` (``id``, ``piece``)."""
    placed = tokens.select(key, F.posexplode("ids").alias("position", "id"))
    # a vocabulary has a fixed size
    found = placed.join(F.broadcast(pieces), "id").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("found"))
    return found.select(key, F.array_join("found.piece", " ").alias("decoded"))


def common_word_table(docs: DataFrame, definition: str, common_words: int) -> dict[bytes, tuple[bytes, str]]:
    """The commonest words with their ids (as 32-bit integers in a row) and
    their decoded text."""
    spark = docs.sparkSession
    words = stored(docs.select(F.explode(F.split("text", WHITE_SPACE + "+")).alias("word")).groupBy("word").count()
                   .where((F.octet_length("word") <= MAX_WORD_BYTES) & (F.col("word") != "")), "words")
    # the least count that few enough words reach, in steps of a twentieth of a power of two
    step = F.floor(F.log2("count") * 20)
    least, taken = 0, 0
    for row in words.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        taken += row["n"]
        if taken > common_words:
            least = row["step"] + 1
            break
    common = words.where(step >= least).select("word")

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        return {"word": batch.column(0), "ids": encode_words(definition, as_bytes(batch.column(0)))}

    encoded = map_batches(common.repartition(spark.sparkContext.defaultParallelism), rows,
                          "word string, ids array<int>").persist()
    pieces = spark.createDataFrame(sorted(_pieces(definition).items()), "id int, piece string")
    table = encoded.join(decode(encoded, pieces, "word"), "word").toArrow()
    encoded.unpersist()
    return {w: (np.array(ids, np.int32).tobytes(), decoded) for w, ids, decoded in
            zip(as_bytes(table["word"].combine_chunks()), table["ids"].to_pylist(), table["decoded"].to_pylist())}


def encode_and_decode(docs: DataFrame, tokenizer_file: str, common_words: int = 250_000) -> DataFrame:
    """``doc_id``, ``ids`` (array) and ``decoded`` (text) for every row."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, common_word_table(docs, definition, common_words)))

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        definition, table = shared.value
        texts = [(t or b"").split() for t in as_bytes(batch.column(1))]
        rare = list(set(chain.from_iterable(texts)).difference(table))
        pieces = _pieces(definition)
        own = {w: (np.array(ids, np.int32).tobytes(), " ".join(map(pieces.__getitem__, ids)))
               for w, ids in zip(rare, encode_words(definition, rare))}
        found = [[table.get(w) or own[w] for w in words] for words in texts]
        ids = [b"".join([x[0] for x in f]) for f in found]
        ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
        return {"doc_id": batch.column(0),
                "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)),
                "decoded": [" ".join([x[1] for x in f if x[1]]) for f in found]}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, ids array<int>, decoded string")
