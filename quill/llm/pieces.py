"""SentencePiece encoding and decoding with the n best segmentations.

A text's pieces form a lattice. A forward Viterbi pass gives the best score of
every prefix. These scores are exact estimates of what is left for an A* search
that walks back from the end, so the search meets complete segmentations best
first and opens only what belongs to the n best.

No piece crosses from a letter into the white space after it, and in many
vocabularies none joins letters to other characters. So a text's lattice falls
apart into one per word. Words repeat, so each is searched once; the n best of
a text follow from those of its words.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How vocabularies write a space.
SPACE = "▁"
#: Ways to cut a text into words, each with the white space before it; line ends stand alone. The first also
#: parts letters from other characters. A vocabulary takes the first that none of its pieces crosses.
CUTS = [r" *[^\W\d_¹²³]+| *(?:[^\w \n]|[\d_¹²³])+|\n| +", r"\n| +[^ \n]*|[^ \n]+"]
#: Words that a worker keeps, at about 300 bytes each.
KEPT_WORDS = 1_000_000
#: Score of a byte piece: below any piece of a vocabulary.
UNKNOWN = -25.0
#: Scores are rounded to such parts, so that sums of them are exact and ties are seen as ties.
PART = 2.0**-20


@dataclass
class Vocabulary:
    """Pieces as a tree by character, and the ids of the 256 byte pieces that stand in for unknown characters.

    ``words`` is the pattern that cuts texts for this vocabulary. A node holds the score and ids of the piece that ends there (no ids if none does) and the nodes after it.
    """

    tree: dict[str, tuple]
    byte_ids: list[int]
    words: str

    def spelled(self, character: str) -> tuple:
        """The node of an unknown character: its bytes."""
        ids = tuple(self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass"))
        return UNKNOWN * len(ids), ids, {}


def read_vocabulary(path: str) -> Vocabulary:
    """Vocabulary of a SentencePiece model with byte pieces.

    Unigram models hold log probabilities. Models of merged pairs hold ranks instead (0, -1, -2, ...);
    a piece of rank r then scores -ln(r + 2), as frequencies fall with rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        scores = {i: -math.log(2 - s) for i, s in scores.items()}
    return vocabulary_of({model.id_to_piece(i).replace(SPACE, " "): (s, (i,)) for i, s in scores.items()}, sorted(i for i in ids if model.is_byte(i)), path)


def vocabulary_of(pieces: dict[str, tuple[float, tuple[int, ...]]], byte_ids: list[int], path: str = "vocabulary") -> Vocabulary:
    fitting = [cut for cut in CUTS if all(re.fullmatch(cut, p) for p in pieces)]
    if not fitting:
        raise ValueError(f"{path}: a piece crosses a word's end")
    vocabulary = Vocabulary({}, byte_ids, fitting[0])
    # shorter pieces first, so that a node is complete before others hang on it
    for piece in sorted(pieces, key=len):
        nodes = vocabulary.tree
        for n, character in enumerate(piece[:-1]):
            if character not in nodes:
                # a character that only begins pieces can also stand alone, in bytes
                nodes[character] = (0.0, (), {}) if n else vocabulary.spelled(character)
            nodes = nodes[character][2]
        score, ids = pieces[piece]
        nodes[piece[-1]] = (round(score / PART) * PART, ids, {})
    return vocabulary


def pieces_at(word: str, start: int, vocabulary: Vocabulary) -> Iterator[tuple[int, float, tuple[int, ...]]]:
    """Pieces that start at a position: end, score and ids."""
    node, end = vocabulary.tree.get(word[start]) or vocabulary.spelled(word[start]), start + 1
    while node:
        if node[1]:
            yield end, *node[:2]
        node = node[2].get(word[end]) if end < len(word) else None
        end += 1


def two_best(word: str, vocabulary: Vocabulary) -> tuple[list[int], float, float]:
    """Forward Viterbi pass: the best segmentation's ids, its score, and the second best score.

    Written out without :func:`pieces_at`, as most of the time of an encoding is spent here.
    """
    begin, size = vocabulary.tree.get, len(word)
    best, second, last = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [(0, ())] * (size + 1)
    for start in range(size):
        first, end = best[start], start
        node = begin(word[start]) or vocabulary.spelled(word[start])
        while node:
            end += 1
            gain, ids, longer = node
            if ids:
                score, known = first + gain, best[end]
                if score > known:
                    other = second[start] + gain
                    second[end] = known if known > other else other
                    best[end], last[end] = score, (start, ids)
                elif score > second[end]:
                    second[end] = score
            if end == size:
                break
            node = longer.get(word[end])
    path, end = [], size
    while end:
        end, ids = last[end]
        path.append(ids)
    return [i for ids in reversed(path) for i in ids], best[size], second[size]


def n_best(word: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations of a word: score and piece ids, best first, ties in a fixed order.

    A* from the end: what is left to the start is known exactly from a forward Viterbi pass. Of equally good paths,
    the search follows the one nearest the start, so it does not open all ways to cut a long repetitive word.
    """
    size = len(word)
    best = [0.0] + [-math.inf] * size
    edges: list[list[tuple[float, int, tuple[int, ...], float]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for end, gain, ids in pieces_at(word, start, vocabulary):
            score = best[start] + gain
            edges[end].append((-score, start, ids, gain))
            best[end] = max(best[end], score)
    # a path leaves a place by its n best pieces at most, as each of them leads to a segmentation of its own
    edges = [heapq.nsmallest(n, own) for own in edges]
    number = itertools.count()
    found, queue = [], [(-best[size], size, 0, 0.0, None)]
    while queue and len(found) < n:
        _, end, _, score, path = heapq.heappop(queue)
        if end == 0:
            ids = []
            while path:
                own, path = path
                ids += own
            found.append((score, tuple(ids)))
            continue
        for ahead, start, own, gain in edges[end]:
            heapq.heappush(queue, (ahead - score, start, next(number), score + gain, (own, path)))
    return found


class Words(dict):
    """Each word's best ids (as bytes), their score, and how much worse its second best segmentation is.

    Once half of the words to keep are known, they become the older half, which only words met again leave.
    """

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n, self.older = vocabulary, n, {}
        self.cut = re.compile(vocabulary.words).findall

    def __missing__(self, word: str) -> tuple[bytes, float, float]:
        entry = self.older.get(word)
        if entry is None:
            ids, score, second = two_best(word, self.vocabulary)
            entry = array("i", ids).tobytes(), score, score - second
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = entry
        return entry

    def encode(self, text: str) -> tuple[np.ndarray, list[tuple[float, list[tuple[int, tuple[int, ...]]]]]]:
        """Best ids of a text, and its ``n`` best segmentations as score and changed words.

        A segmentation among the n best changes only words among those n - 1 whose second best costs least:
        any other change could be swapped for each of these. Only these words are searched further.
        """
        if not text:
            return np.zeros(0, np.int32), [(0.0, [])]
        words = self.cut(" " + text)
        ids, scores, losses = zip(*map(self.__getitem__, words))
        score, plans = math.fsum(scores), [(0.0, [])]
        losses = np.array(losses)
        for i in np.sort(np.argpartition(losses, self.n - 1)[: self.n - 1] if self.n <= len(losses) else np.arange(len(losses))):
            (top, _), *others = n_best(words[i], self.vocabulary, self.n)
            changed = [(loss + top - s, [*plan, (int(i), own)]) for loss, plan in plans for s, own in others]
            plans = heapq.nsmallest(self.n, plans + changed, key=lambda p: p[0])
        return np.frombuffer(b"".join(ids), np.int32), [(score - loss, plan) for loss, plan in plans]


def spellings(vocabulary: Vocabulary) -> list[bytes | None]:
    """The bytes that each id stands for; none for ids that encoding never gives."""
    known = {i: bytes([n]) for n, i in enumerate(vocabulary.byte_ids)}
    open_ = [("", vocabulary.tree)]
    while open_:
        start, nodes = open_.pop()
        for character, (_, ids, longer) in nodes.items():
            if len(ids) == 1:
                known.setdefault(ids[0], (start + character).encode("utf-8", "surrogatepass"))
            open_.append((start + character, longer))
    return [known.get(i) for i in range(max(known) + 1)]


def decode_texts(documents: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``documents`` with the text that their piece ids stand for, without the space put before its first word.

    No ids give an empty text, null gives null. Ids that are not in the vocabulary are an error. A column named ``text_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spellings(vocabulary))

    def decode(ids: pa.Array) -> pa.Array:
        known, texts = pa.array(shared.value, pa.binary()), []
        # few rows at a time, as texts may be long
        for part in (ids.slice(i, 500) for i in range(0, len(ids), 500)):
            spelled = known.take(part.flatten())
            if spelled.null_count:
                raise ValueError("an id is not in the vocabulary")
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()], dtype=np.int64)
            # pieces lie one after another in memory, so a text is all bytes from its first to its last
            _, starts, data = spelled.buffers()
            starts = np.frombuffer(starts, np.int32, len(spelled) + 1) if len(spelled) else np.zeros(1, np.int32)
            whole = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(starts[ends]), data or pa.py_buffer(b"")])
            texts.append(pc.if_else(part.is_valid(), pc.utf8_slice_codeunits(whole.cast(pa.string()), 1), pa.scalar(None, pa.string())))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return documents.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(ids_col)))


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, n: int = 4, text_col: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids`` (the best segmentation), ``n_pieces`` and ``best``.

    ``best`` lists the ``n`` best segmentations, best first: ``score``, and ``changes`` against the first
    one as word number (words as the vocabulary cuts them) and piece ids, so that a text is not stored n times. Texts are taken as written.
    Null and empty texts have no pieces and one empty segmentation. Columns with these names are replaced.
    """
    # a worker keeps a broadcast value between tasks, and with it the words that it has searched
    shared = documents.sparkSession.sparkContext.broadcast((vars(vocabulary), {}))
    kept = documents.drop("piece_ids", "n_pieces", "best")
    change = pa.struct([("word", pa.int32()), ("piece_ids", pa.list_(pa.int32()))])
    best_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, kept_words = shared.value
        if "words" not in kept_words:
            kept_words["words"] = Words(Vocabulary(**parts), n)
        words = kept_words["words"]
        for whole in batches:
            # few rows at a time, as texts may be long
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                ids, best = [], []
                for text in batch.column(text_col):
                    own, plans = words.encode(text.as_py() or "")
                    ids.append(own)
                    best.append([{"score": s, "changes": [{"word": w, "piece_ids": list(p)} for w, p in plan]} for s, plan in plans])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids) if ids else [], pa.int32())
                new = [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(np.diff(ends), pa.int32()), pa.array(best, best_type)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "piece_ids", "n_pieces", "best"])

    added = "piece_ids array<int>, n_pieces int, best array<struct<score:double,changes:array<struct<word:int,piece_ids:array<int>>>>>"
    schema = kept.limit(0).select("*", *(F.lit(None).cast(t).alias(c) for c, t in (x.split(" ", 1) for x in added.split(", ")))).schema
    return kept.mapInArrow(encode, schema)
