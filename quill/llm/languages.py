"""Language identification by the pieces of words.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to put it together from pieces; a
forward pass over its letters adds them up. Training needs the expected use of
each piece, which the same pass and one from the end give. Texts of all labelled
documents count.

Words repeat, so a task scores each once, all new words of one length at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.hashing import BASE, INVERSE, powers, prefix_sums, range_hashes
from quill.session import new_work_dir

#: How vocabularies write a space.
SPACE = "▁"
#: Longer words are cut into words of this length, which keeps their probabilities within a double's range.
LONGEST_WORD = 24
#: Characters that are read at once; a word over a joint counts as two.
BLOCK = 1 << 21
#: Letters without a piece share one piece with their neighbours in Unicode: 128 letters each, in so many pieces.
SPARE = 1024
#: Words whose scores a task keeps.
KEPT_WORDS = 1_000_000
#: Upper bits of a piece's key that find it.
BITS = 20
NONE = "und"


class Pieces(NamedTuple):
    """A vocabulary's pieces as keys in order, with their ids.

    ``first`` holds the place of the first key for each value of its upper :data:`BITS` bits, or -1, and ``depth``
    the most keys that share them. ``longest`` is the longest piece and ``count`` the number of ids.
    """

    keys: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    depth: int
    longest: int
    count: int


class Languages(NamedTuple):
    """Piece probabilities (one row per piece, one column per language) and the languages' names."""

    pieces: Pieces
    names: list[str]
    chances: np.ndarray


def read_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece model that consist of letters, with or without a space before them."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return pieces_of([model.id_to_piece(i).replace(SPACE, " ") for i in range(model.vocab_size()) if not model.is_byte(i)])


def pieces_of(pieces: list[str]) -> Pieces:
    kept = sorted({p for p in pieces if p.removeprefix(" ").isalpha() or p == " "})
    keys = np.array([piece_keys(codes(p)[None])(0, len(p))[0] for p in kept], np.uint64)
    ids = np.argsort(keys)
    keys = keys[ids]
    upper, first, sizes = np.unique(keys >> np.uint64(64 - BITS), return_index=True, return_counts=True)
    places = np.full(1 << BITS, -1, np.int32)
    places[upper.astype(np.int64)] = first
    return Pieces(keys, ids, places, int(sizes.max(initial=0)), max(map(len, kept), default=1), len(kept) + SPARE)


def piece_keys(words: np.ndarray) -> Callable[[int, int], np.ndarray]:
    """A function that gives the key of what lies between two places, for each of the words (rows of code points)."""
    sums = np.zeros((words.shape[1] + 1, len(words)), np.uint64)
    np.cumsum((words.T.astype(np.uint64) + np.uint64(1)) * powers(BASE, words.shape[1])[:, None], axis=0, out=sums[1:])
    # a multiple of the base, so that single letters differ in their upper bits too
    back = powers(INVERSE, words.shape[1] + 1) * np.uint64(BASE)
    return lambda start, end: (sums[end] - sums[start]) * back[start]


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def words_of(text: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of letters, cut at the longest word."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], letter[text].astype(np.int8), [0]))))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if len(sizes) and sizes.max() > LONGEST_WORD:
        parts = -(-sizes // LONGEST_WORD)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * LONGEST_WORD, np.repeat(starts + sizes, parts)
        sizes = np.minimum(ends - starts, LONGEST_WORD)
    return starts, sizes


def lattice(words: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces in words of one length, a row of code points each: start, end, rows that hold one there, its ids."""
    keys_of = piece_keys(words)
    for end in range(1, words.shape[1] + 1):
        for start in range(max(0, end - pieces.longest), end):
            keys = keys_of(start, end)
            first = pieces.first[(keys >> np.uint64(64 - BITS)).view(np.int64)]
            rows = np.flatnonzero(first >= 0)
            at, keys = first[rows], keys[rows]
            for _ in range(pieces.depth - 1):
                at = np.where(pieces.keys[at] < keys, np.minimum(at + 1, len(pieces.keys) - 1), at)
            known = pieces.keys[at] == keys
            rows, ids = rows[known], pieces.ids[at[known]]
            if end == start + 1 and len(rows) < len(words):
                every = pieces.count - SPARE + (words[:, start] >> 7).astype(np.int64) % SPARE
                every[rows] = ids
                rows, ids = np.arange(len(words)), every
            if len(rows):
                yield start, end, rows, ids


def word_chances(words: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Forward pass: each word's probability in every language, over all its segmentations."""
    forward = np.zeros((words.shape[1] + 1, len(words), chances.shape[1]))
    forward[0] = 1
    for start, end, rows, ids in lattice(words, pieces):
        forward[end, rows] += forward[start, rows] * chances[ids]
    return forward[-1]


def expected_pieces(words: np.ndarray, counts: np.ndarray, language: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected to occur in words of known languages, by piece and language."""
    size, arcs = words.shape[1], list(lattice(words, pieces))
    forward, backward = np.zeros((size + 1, len(words))), np.zeros((size + 1, len(words)))
    forward[0] = backward[-1] = 1
    own = [chances[ids, language[rows]] for _, _, rows, ids in arcs]
    for (start, end, rows, _), chance in zip(arcs, own):
        forward[end, rows] += forward[start, rows] * chance
    for (start, end, rows, _), chance in sorted(zip(arcs, own), key=lambda a: -a[0][0]):
        backward[start, rows] += backward[end, rows] * chance
    weight = counts / forward[-1]
    shares = [weight[rows] * forward[start, rows] * chance * backward[end, rows] for (start, end, rows, _), chance in zip(arcs, own)]
    places = [ids * chances.shape[1] + language[rows] for _, _, rows, ids in arcs]
    return np.bincount(np.concatenate(places), np.concatenate(shares), chances.size).reshape(chances.shape)


def with_space(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Words of one size as rows of code points, with a space before each."""
    words = np.full((len(starts), size + 1), ord(" "), np.uint32)
    words[:, 1:] = text[starts[:, None] + np.arange(size)]
    return words


def distinct_words(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words in order, where each first occurs, and which of them each word is."""
    return np.unique(range_hashes(prefix_sums(text), starts, starts + sizes), return_index=True, return_inverse=True)


def strings_at(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[str]:
    ends = np.cumsum(sizes)
    places = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
    together = text[places].tobytes().decode("utf-32-le", "surrogatepass")
    return [together[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]


class Scores:
    """Logarithms of the probabilities of words met so far, by their hashes in order."""

    def __init__(self, languages: Languages):
        self.languages = languages
        self.words, self.logs = np.zeros(0, np.uint64), np.zeros((0, len(languages.names)))

    def of(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        pieces, _, chances = self.languages
        words, first, which = distinct_words(text, starts, sizes)
        at = np.searchsorted(self.words, words)
        known = np.zeros(len(words), bool)
        inside = at < len(self.words)
        known[inside] = self.words[at[inside]] == words[inside]
        logs = np.zeros((len(words), len(self.languages.names)))
        logs[known] = self.logs[at[known]]
        size_of = np.where(known, 0, sizes[first])
        for size in np.unique(size_of[~known]):
            new = np.flatnonzero(size_of == size)
            logs[new] = np.log(word_chances(with_space(text, starts[first[new]], size), pieces, chances))
        if len(self.words) > KEPT_WORDS:
            self.words, self.logs = words, logs
        else:
            self.words = np.insert(self.words, at[~known], words[~known])
            self.logs = np.insert(self.logs, at[~known], logs[~known], axis=0)
        return logs[which]


def joined(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts in blocks: code points, and where each text starts in the block (texts that are not in it: at its end)."""
    parts, size, starts = [], 0, np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        starts[i:] = size
        for at in range(0, len(text), BLOCK):
            part = text[at : at + BLOCK]
            parts += [part, " "]
            size += len(part) + 1
            if size >= BLOCK:
                starts[i + 1 :] = size
                yield codes("".join(parts)), starts
                parts, size, starts = [], 0, np.zeros(len(texts), np.int64)
    if parts:
        yield codes("".join(parts)), starts


def larger(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    """Batches put together to at least so many rows, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def train_languages(documents: DataFrame, pieces: Pieces, rounds: int = 2, lang_col: str = "lang", text_col: str = "text") -> Languages:
    """Piece probabilities of every language that the documents name, from all their words.

    The first round takes all pieces as equally likely; each round counts with the probabilities of the one before.
    Documents without text or language are left out. Only numbers per piece and language reach the driver.
    """
    spark = documents.sparkSession
    known = documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = letters()
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            which_lang = langs.indices.to_numpy()
            for part in range(0, batch.num_rows, 500):
                texts = batch.column("text").slice(part, 500).to_pylist()
                for text, begins in joined(texts):
                    starts, sizes = words_of(text, letter)
                    owner = which_lang[part + np.searchsorted(begins, starts, "right") - 1]
                    for lang in np.unique(owner):
                        own = owner == lang
                        _, first, which = distinct_words(text, starts[own], sizes[own])
                        words = strings_at(text, starts[own][first], sizes[own][first])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([langs.dictionary[int(lang)].as_py()] * len(words)), pa.array(words, pa.string()), pa.array(np.bincount(which))],
                            names=["lang", "word", "n"],
                        )

    path = new_work_dir(spark, "language_words")
    words = known.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # a small table, but each row takes long
    words.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(path)
    words = spark.read.parquet(path)
    names = sorted(r[0] for r in words.select("lang").distinct().collect())
    chances = np.full((pieces.count, len(names)), 1 / pieces.count)
    for _ in range(rounds if names else 0):
        shared = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            used = np.zeros(shared.value.shape)
            for batch in larger(batches):
                language = np.searchsorted(names, batch.column("lang").to_numpy().astype(str))
                counts, own = batch.column("n").to_numpy(), batch.column("word").to_pylist()
                sizes = np.array([len(w) for w in own])
                text, starts = codes("".join(own)), np.cumsum(sizes) - sizes
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    used += expected_pieces(with_space(text, starts[at], size), counts[at], language[at], pieces, shared.value)
            piece, language = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(used[piece, language])], names=["piece", "language", "n"])

        expected = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        # a tenth of an occurrence for every piece, so that none is impossible
        used = np.full(chances.shape, 0.1)
        used[expected["piece"], expected["language"]] += expected["n"]
        chances = used / used.sum(axis=0)
    return Languages(pieces, names, chances)


def identify(documents: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, the likeliest language, and ``score``, its probability among those known.

    All languages are as likely before the text is read; ties go to the first by name. A text that is null or has no
    letter is ``und`` with score 0. So is every text if no language is known. Columns with these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, scores, letter = shared.value.names, Scores(shared.value), letters()
        for batch in batches:
            found = []
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [t or "" for t in part.to_pylist()]
                likely, n_words = np.zeros((len(texts), len(names))), np.zeros(len(texts), np.int64)
                for text, begins in joined(texts):
                    starts, sizes = words_of(text, letter)
                    owner = np.searchsorted(begins, starts, "right") - 1
                    logs = scores.of(text, starts, sizes)
                    n_words += np.bincount(owner, minlength=len(texts))
                    for i in range(len(names)):
                        likely[:, i] += np.bincount(owner, logs[:, i], len(texts))
                for row, n in zip(likely, n_words):
                    if n and names:
                        best = int(row.argmax())
                        found.append({"lang_pred": names[best], "score": float(1 / np.exp(row - row[best]).sum())})
                    else:
                        found.append({"lang_pred": NONE, "score": 0.0})
            yield pa.array(found, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    judged = F.arrow_udf(judge, "lang_pred string, score double")
    kept = documents.drop(*({"lang_pred", "score"} & set(documents.columns)))
    return kept.withColumn("_judged", judged(F.col(text_col))).select(*kept.columns, "_judged.lang_pred", "_judged.score")
