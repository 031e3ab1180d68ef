"""Byte-pair encoding and decoding with a published word-level vocabulary.

A text is normalised and cut into words. The distinct new words of a batch are visited in sorted order,
which walks the trie of their prefixes depth first: the state of a prefix, its last token, is worked out
once and serves every word below it. A prefix ends in the one token that joins the state before it
cleanly, that is, where merging by rank never crosses the border between the two.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm.tables import once_per_worker, read

VOCABULARY = "word_bpe_49k.json"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# the same words in lower-case text whose letters are all below 256, where plain ranges are faster
LATIN_WORD = re.compile("[a-zªµºß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼½¾]"
                        "|[^a-zªµºß-öø-ÿ0-9²³¹¼½¾\\t-\\r \x85\xa0]+")
END = "</w>"
CHUNK_CHARS = 1_000_000
KEPT_WORDS = 200_000
ROWS_PER_PIECE = 250


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or one of those after 255 in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b if b in plain else 256 + rest.index(b)) for b in range(256)}


def _is_latin(text: str) -> bool:
    return len(text.encode("latin-1", "ignore")) == len(text)


class Codec:
    """Encoder and decoder for one vocabulary file, with a bounded memory of encoded words."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        self.id_of: dict[str, int] = file["model"]["vocab"]
        merges = [tuple(m) for m in file["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in merges}
        self.born = {token: self.rank[pair] for token, pair in self.halves.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.token_of = {i: t for t, i in [*self.id_of.items(), *self.special.items()]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.inner = {t: t for t in self.id_of if not t.endswith(END)}
        self.final = {t.removesuffix(END): t for t in self.id_of if t.endswith(END)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.letters = _byte_letters()
        self.joins: dict[tuple[str, str], bool] = {}
        self.ids: dict[str, bytes] = {}
        self.both: dict[str, tuple[str, str]] = {}

    def joins_cleanly(self, left: str, right: str) -> bool:
        """Whether merging `left + right` by rank ends in exactly these two tokens.

        Undoes the merges of both tokens, latest first. At each step the tokens at the border could merge
        with each other; that happens if it ranks before the merges that take them into their own token.
        """
        never = len(self.rank)
        left_next = right_next = never
        while True:
            across = self.rank.get((left, right), never)
            if across < left_next and across <= right_next:
                return False
            a, b = self.born.get(left, -1), self.born.get(right, -1)
            if a > b:
                left, left_next = self.halves[left][1], a
            elif b >= 0:
                right, right_next = self.halves[right][0], b
            else:
                return True

    def _last_token(self, letters: str, before: list[str], tokens: dict[str, str]) -> str:
        """The last token of the encoding of `letters`; before[i] is that of the first i letters."""
        n, joins = len(letters), self.joins
        for start in range(n - 1, max(-1, n - self.longest - 1), -1):
            token = tokens.get(letters[start:])
            if token is not None:
                if not start:
                    return token
                pair = (before[start], token)
                clean = joins.get(pair)
                if clean is None:
                    clean = joins[pair] = self.joins_cleanly(*pair)
                if clean:
                    return token
        raise ValueError(f"the vocabulary has no token for the end of {letters!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, ids) of distinct words, sharing the states of common prefixes."""
        last, states = "", [""]  # states[i]: the last token of the first i letters of the current path
        for letters, word in sorted((w.encode().decode("latin-1").translate(self.letters), w) for w in words):
            shared = min(len(last), len(letters))
            while not letters.startswith(last[:shared]):
                shared -= 1
            del states[shared + 1:]
            for n in range(len(states), len(letters)):
                states.append(self._last_token(letters[:n], states, self.inner))
            last = letters[:-1]
            token = self._last_token(letters, states, self.final)
            ids, at = [self.id_of[token]], len(letters) - len(token) + len(END)
            while at:
                ids.append(self.id_of[states[at]])
                at -= len(states[at])
            yield word, ids[::-1]

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join([self.token_of[i] for i in ids])

    def _words(self, text: str | None) -> list[str]:
        """The words of a text; special tokens in it stand as words of their own."""
        found: list[str] = []
        for part in self.split_special.split(text or "") if self.split_special else [text or ""]:
            if part in self.special:
                found.append(part)
            else:
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                plain = plain.lower()
                found += (LATIN_WORD if _is_latin(plain) else WORD).findall(plain)
        return found

    def _words_of(self, texts: Iterable[str | None], known: dict, entry) -> Iterator[list[str]]:
        """The words of each text, after `known` holds entry(ids) for all of them."""
        def chunk(held):
            new = set().union(*held).difference(known)
            if len(known) + len(new) > KEPT_WORDS:
                known.clear(), self.joins.clear()
                new = set().union(*held)
            special = [(t, [self.special[t]]) for t in new & self.special.keys()]
            for word, ids in [*special, *self.encode_words(new - self.special.keys())]:
                known[word] = entry(ids)
            yield from held

        held, size = [], 0
        for text in texts:
            held.append(self._words(text))
            size += len(text or "")
            if size > CHUNK_CHARS:
                yield from chunk(held)
                held, size = [], 0
        yield from chunk(held)

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self.ids.clear(), self.both.clear(), self.joins.clear()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for words in self._words_of(texts, self.ids, lambda ids: np.array(ids, np.int32).tobytes()):
            yield np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32)

    def round_trip(self, texts: Iterable[str | None]) -> Iterator[tuple[str, str]]:
        """The ids of each text, as decimal numbers joined by spaces, and the text decoded from them."""
        for words in self._words_of(texts, self.both, lambda ids: (" ".join(map(str, ids)), self.decode(ids))):
            pairs = [*map(self.both.__getitem__, words)]
            yield " ".join([ids for ids, _ in pairs]), " ".join([text for _, text in pairs])


def codec_of(spark: SparkSession, folder: str | None = None):
    """A function that gives the codec inside a task; the vocabulary file lies in `folder` or $TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())

    return lambda: once_per_worker(path, lambda: Codec(sent.value))


def encoder(spark: SparkSession, folder: str | None = None):
    """A column function from texts to arrays of token ids; missing and empty texts have none."""
    codec = codec_of(spark, folder)
    return F.pandas_udf(lambda text: pd.Series([*codec().encode(text)]), "array<int>")


def decoder(spark: SparkSession, folder: str | None = None):
    """A column function from arrays of token ids to text: the tokens joined by spaces."""
    codec = codec_of(spark, folder)
    return F.pandas_udf(lambda ids: pd.Series([codec().decode(i if i is not None else ()) for i in ids]), "string")


def encode_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """(key, ids, n_tokens) per row. Results leave a task in small pieces, so their size never builds up there."""
    codec = codec_of(docs.sparkSession, folder)

    def run(batches):
        for pdf in batches:
            ids = codec().encode(pdf["text"])
            for at in range(0, len(pdf), ROWS_PER_PIECE):
                piece = pdf[["key"]].iloc[at:at + ROWS_PER_PIECE]
                yield piece.assign(ids=[*islice(ids, len(piece))])
        codec().forget()  # the worker may wait for another job's tasks

    schema = f"key {docs.schema[key].dataType.simpleString()}, ids array<int>"
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, schema)
            .select(F.col("key").alias(key), "ids", F.size("ids").alias("n_tokens")))


def round_trip_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) per row: its token ids and their decoded text as digests.

    The ids and texts are dropped inside the task, so the result stays small; use `encoder` and
    `decoder` for the values themselves. Missing texts count as empty.
    """
    codec = codec_of(docs.sparkSession, folder)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(column: pd.Series) -> pd.DataFrame:
        hexed = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
        return pd.DataFrame([(ids.count(" ") + bool(ids), hexed(ids), hexed(decoded))
                             for ids, decoded in codec().round_trip(column)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key), digests(text).alias("d")).select(key, "d.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and the digests of its ids and decoded text."""
    return round_trip_digests(read(spark, folder, "documents"))
