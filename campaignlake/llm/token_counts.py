"""Token counts of texts, looked up on the map side: no pre-token is ever shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from campaignlake.llm.pieces import SPACED_PIECES, PieceCoder, kept_in_worker
from campaignlake.llm.textbytes import filled, row_ranges


def frequent_piece_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary holds whole.

    A byte-pair vocabulary has merged exactly the most frequent pre-tokens into single entries, so it
    serves as the table of frequent ones. Its size is the vocabulary's, whatever the corpus holds.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    whole = [t for t in dict.fromkeys(texts) if t not in special and SPACED_PIECES.fullmatch(t)]
    return {t: len(e.ids) for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False), strict=True)}


def count_tokens(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """Count each text's bytes and tokens: ``(id_col, n_bytes, n_tokens, over_limit)``.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Counts are those the tokenizer
    library gives without added special tokens; a special token's own string inside a text counts as
    that token. Frequent pre-tokens are looked up in a table that every worker receives; the others
    are encoded once by the worker that meets them and then remembered there.

    A null or empty text has no bytes and no tokens. Repeated rows are each counted, other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_piece_lengths(tokenizer_json)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, frequent = shared.value
        lengths = kept_in_worker(
            f"lengths {hash(content)}", lambda: PieceCoder(content, SPACED_PIECES.findall, len, sum, frequent)
        )
        for batch in batches:
            texts = filled(batch.column(1))
            for start, end in row_ranges(texts, 1 << 20):
                part = texts.slice(start, end - start)
                tokens = pa.array(lengths(part.to_pylist()), pa.int64())
                sizes = pc.binary_length(part).cast(pa.int64())
                over = pc.greater(tokens, limit)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), sizes, tokens, over], names)

    names = [id_col, "n_bytes", "n_tokens", "over_limit"]
    rows = docs.select(id_col, docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
