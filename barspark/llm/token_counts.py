"""Token counts of documents, with every different stretch of text tokenised once.

A tokenizer's vocabulary shows where tokens can never reach across: after a
character that is followed by a space, and on both sides of a character that no
longer token holds. Cut there, a text falls into pre-tokens, and its number of
tokens is the sum of theirs.

Documents that one task reads form a block. Each becomes the frequencies of its
pre-tokens, each different pre-token of the block is tokenised once, and the
frequencies are joined to the counts and added up. Token ids are never kept, and
nothing is shuffled: words are so many and so short that sending them to meet
their copies in other blocks costs far more than counting them again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barspark.llm.shingles import batches_of_rows

_SPACE = "▁"


class _Pieces:
    """The tokenizer in ``path``, and the pattern of the pre-tokens that follows from its vocabulary."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        joining = {c for piece in pieces if len(piece) > 1 for c in piece} - {_SPACE}
        self.mark = len(self.model.encode("\n"))
        if (any(_SPACE in piece.lstrip(_SPACE) for piece in pieces) or "\n" in joining
                or len(self.model.encode("\n\n")) != self.mark + 1 or self.model.normalize("ﬁ  x") != "▁ﬁ▁▁x"):
            raise ValueError(f"{path}: tokens span words, or texts are changed before they are cut")
        together = "".join(map(re.escape, sorted(joining)))
        self.pattern = re.compile(f" *[{together}]+| +|[^ {together}]")

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text``, which the tokenizer reads as if a space stood before it."""
        return self.pattern.findall(" " + text.replace(_SPACE, " ")) if text else []

    def counts(self, words: list[str]) -> list[int]:
        """The number of tokens of each pre-token. A newline before it keeps it apart from the space that is added."""
        return [len(ids) - self.mark for ids in self.model.encode(["\n" + word for word in words], num_threads=1)]


def count_tokens(docs: DataFrame, tokenizer: str, block_words: int = 500_000) -> DataFrame:
    """The number of tokens of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a sentencepiece model that all executors can open
    and whose tokens never span a space. A block ends when it has ``block_words``
    different pre-tokens, which bounds its memory. Returns doc_id, n_bytes (of the text in
    UTF-8) and n_tokens, without tokens for begin or end; names of special tokens
    inside a text are ordinary text. Null texts count as empty and have no
    tokens. Every row gives one row, ids may be null or repeat, other columns are
    ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = _Pieces(tokenizer), {}
        for batch in batches_of_rows(batches):
            texts = batch["text"].fill_null("")
            frequencies = [Counter(pieces.split(text)) for text in texts.to_pylist()]
            new = list({word for found in frequencies for word in found if word not in known})
            known.update(zip(new, pieces.counts(new), strict=True))
            tokens = [sum(known[word] * times for word, times in found.items()) for found in frequencies]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64())})
            if len(known) >= block_words:
                known.clear()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
