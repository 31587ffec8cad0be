"""Token ids from a word-level ``tokenizers`` file, for whole texts at once.

The vocabularies meant here drop white space, so no token runs over a blank
and a text's ids are those of its words, one after another.  Each distinct
word is encoded once by the ``tokenizers`` library and kept in a bounded cache.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from proxylog.llm.tokens import RecentCache, byte_characters, read_binary

#: Words that one worker keeps in each of two generations.
CACHED_WORDS = 400_000
#: A word of Western European letters and the punctuation after it; neither half changes how the other is split.
WORD_AND_STOPS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordEncoder:
    """Encodes texts with the content of a ``tokenizers`` file that drops white space."""

    def __init__(self, tokenizer_json: bytes, cached: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        # Their names in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
            i for word in "ab" for i in self.tokenizer.encode(word, add_special_tokens=False).ids
        ]:
            raise ValueError("this vocabulary has tokens that depend on white space")
        self.written = str.maketrans(dict(enumerate(byte_characters())))
        self.known = RecentCache(self._encode_words, cached)
        self.stops: dict[str, list[int]] = {"": []}

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Plain letters only need lower case before they are merged; all else goes through every step."""
        merge = self.tokenizer.model.tokenize
        for word in words:
            plain = WORD_AND_STOPS.fullmatch(word)
            if not plain:
                yield array("I", self._whole(word)).tobytes()
                continue
            letters, stops = plain.groups()
            if stops not in self.stops:
                if len(self.stops) > 10_000:
                    self.stops = {"": []}
                self.stops[stops] = self._whole(stops)
            letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.written)
            yield array("I", [t.id for t in merge(letters)] + self.stops[stops]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        known = self.known.holding(set(words))
        return b"".join(map(known.__getitem__, words))


@cache
def shared_encoder(tokenizer_json: bytes) -> WordEncoder:
    """One encoder for all tasks of a worker process, without threads of the library's own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def encode_words(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids and then ``end_id``, as little-endian 32-bit numbers.

    Texts are encoded whole, without special tokens.  A null or empty text has
    ``end_id`` alone.  Every row of ``docs`` gives one row, in the same order.
    """
    content = read_binary(docs, tokenizer_path)
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [encoder.encode(text.as_py() or "") + end for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")
