"""Counting the tokens of whole texts.

Most words of a text are strings that the vocabulary holds whole. Which of its strings the tokenizer
really gives as one token is proved once, by encoding each of them alone; a word among them counts
as one token without running the merges, which only the other words need.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.common import Remembered, document_columns, load_tokenizer, row_groups, with_columns

_SEPARATOR = re.compile(r"[\x1c-\x1f]")


def single_token_words(tokenizer_path: str) -> list[str]:
    """Vocabulary strings without white space that encode, alone, as exactly one token.

    The word-end marker of the vocabulary is taken off. Strings in which bytes stand for themselves
    in another alphabet simply fail the proof, so nothing about the format is assumed.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    marker = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = sorted({word.removesuffix(marker) for word in tokenizer.get_vocab()})
    strings = [word for word in strings if word and len(word.split()) == 1 and word == word.strip()]
    found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [word for word, encoded in zip(strings, found) if len(encoded.ids) == 1]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its id, n_bytes (UTF-8) and n_tokens of its whole text; a null text is empty.

    For tokenizers that drop white space before they merge, so that words can be counted one by one.
    Special strings in a text count as the tokenizer's default has them; nothing is added or cut.
    """
    narrow = document_columns(docs, id_column, "text").toDF("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(WordCounter(tokenizer_path, single_token_words(tokenizer_path)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value.counts
        for rows in row_groups(batches):
            texts = [text or "" for text in rows.column("text").to_pylist()]
            n_bytes = pa.array([len(text.encode("utf-8", "surrogatepass")) for text in texts], pa.int64())
            n_tokens = pa.array(map(sum, counts.values([split_words(text) for text in texts])), pa.int64())
            yield with_columns(rows, ["doc_id"], n_bytes=n_bytes, n_tokens=n_tokens)

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")



def split_words(text: str) -> list[str]:
    """The text cut at Unicode white space, to which the four ASCII separators do not belong."""
    if _SEPARATOR.search(text):
        return [word for word in re.split(r"[^\S\x1c-\x1f]+", text) if word]
    return text.split()


@dataclass
class WordCounter:
    """Token counts of words, those that are proved to be single tokens given."""

    tokenizer_path: str
    single: list[str]

    @functools.cached_property
    def counts(self) -> Remembered:
        """Made on first use and then kept, so once for each worker process that holds the object."""
        tokenizer = load_tokenizer(self.tokenizer_path)

        def merge(words: list[str]) -> list[int]:
            return [len(encoded.ids) for encoded in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        return Remembered(merge, known=dict.fromkeys(self.single, 1))
