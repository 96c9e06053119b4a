"""Token ids of whole texts, encoding each distinct word once per task."""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from snapcast.llm.arrays import by_bytes, gather_runs, starts_of

DEFAULT_FILE = "word_bpe_49k.json"


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file's content, read where the job is planned and sent to the tasks.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        return f.read()


def _plain(word: str) -> bool:
    return word.isascii() and word.isalpha()


@lru_cache(maxsize=1)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(spec)


class WordTokenizer:
    """Encodes many texts with a tokenizer that drops white space and lower-cases.

    Such a tokenizer never joins characters across white space, nor a letter with a
    punctuation mark after it, so the ids of a text are those of its words in order.
    Texts that hold the wording of an added token are encoded as a whole.
    """

    def __init__(self, spec: str, max_words: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.added = [t["content"].lower() for t in json.loads(spec)["added_tokens"]]
        self.max_words = max_words  # words remembered between calls
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _words(self, words: list[str]) -> np.ndarray:
        """Positions of the words in the remembered vocabulary, which grows by new ones."""
        if len(self.index) > self.max_words:
            self._forget()
        if new := [w for w in words if w not in self.index]:
            # Words of ASCII letters alone need no normalizing or splitting: the model takes them as they are.
            new.sort(key=_plain)
            plain = bisect_left(new, True, key=_plain)
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new[:plain], add_special_tokens=False)]
            model = self.tokenizer.model
            found += [[t.id for t in model.tokenize(w)] for w in new[plain:]]
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.lengths = np.append(self.lengths, np.fromiter(map(len, found), np.int64, len(found)))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``; null counts as empty."""
        lower = pc.ascii_lower(pc.fill_null(texts, ""))
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        if whole.any():
            lower = pc.if_else(pa.array(whole), "", lower)
        chunks = pc.ascii_split_whitespace(lower)
        per_text = pc.list_value_length(chunks).to_numpy(zero_copy_only=False)
        chunks = chunks.flatten().dictionary_encode()
        # An ASCII letter and a mark after it never share a token: "word," is "word" and ",".
        words = pc.split_pattern(pc.replace_substring_regex(chunks.dictionary, r"([a-z])([!-/:-@\[-`{-~])", r"\1 \2"), " ")
        per_chunk = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        words = words.flatten().dictionary_encode()
        at = self._words(words.dictionary.to_pylist())[words.indices.to_numpy()]
        word_ids = gather_runs(self.ids, starts_of(self.lengths)[at], self.lengths[at])
        word_ends = starts_of(self.lengths[at])
        chunk_starts = word_ends[starts_of(per_chunk)]
        codes = chunks.indices.to_numpy()
        lengths = np.diff(chunk_starts)[codes]
        ids = gather_runs(word_ids, chunk_starts[codes], lengths)
        offsets = starts_of(lengths)[starts_of(per_text)]
        if whole.any():
            runs = np.split(ids, offsets[1:-1])
            for i in np.flatnonzero(whole):
                runs[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, offsets = np.concatenate(runs), starts_of([len(x) for x in runs])
        return offsets, ids


def with_token_counts(docs: DataFrame, spec: str) -> DataFrame:
    """``docs`` with ``n_tokens``: how many tokens each whole text has, none if it is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                offsets, _ = tokenizer.encode(part["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(offsets), pa.int64())], [*part.schema.names, "n_tokens"])

    docs = docs.drop("n_tokens").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("n_tokens", LongType())]))
