"""Toxicity by a support vector machine with a string kernel.

Insults get written with letters put in or left out.  The gap-weighted
subsequence kernel (Lodhi et al., 2002) compares two words by the letter
triples they share in order, also with other letters between, each worth less
the further it is stretched.  The machine also learns from each toxic word with
a letter put in, left out or swapped, so that ``idxiot`` and ``idoit`` count like
``idiot``.  Punctuation inside a word is skipped, and a run of single letters
(``i d i o t``) is one word.

The classifier works on words and is trained on labelled sentences: a sentence
has its document's label, and a word's label follows from the sentences that
contain it.  The kernel is approximated from a set of landmark words (Nyström).
As the kernel is a product of triple weights, the trained machine folds into
one table with a weight per triple, so scoring a word is a short sum, and whole
texts are scored at numpy speed.  A long text has some harmless word that looks
like an insult, so a document's probability depends on its worst word, on how
many words are on the toxic side, and on its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxylog.llm.labels import is_held_out, labelled_texts
from proxylog.llm.text_blocks import BLANK_BYTES, Block, byte_table, find_words, run_hashes, text_blocks
from proxylog.sources.storage import stage

#: Codes of letters: 1 to 26, four more for accented ones, and one for a word's edge.  0 is no letter.
CODES = 32
EDGE = 31
#: Digits that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: A triple may stretch over so many letters, and loses this factor for each one between.
SPAN = 6
DECAY = 0.5
STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]
#: Words that the machine is trained on, by default, and how many of them are landmarks.
TOXIC_WORDS = 400
CLEAN_WORDS = 4_000
#: Altered spellings are learnt for words with at least this share of the most frequent toxic word's documents.
ALTERED_SHARE = 0.2
LANDMARKS = 400
#: Rounds of adding clean words that the machine takes for toxic.
ROUNDS = 3
#: What a word on the wrong side costs.
PENALTY = 20.0
#: Stands for the worst word of a text without any.
NO_WORD = -10.0


def _letter_codes() -> np.ndarray:
    codes = np.zeros(256, np.int64)
    for i in range(26):
        codes[[ord("a") + i, ord("A") + i]] = i + 1
    for digit, letter in LOOKALIKES.items():
        codes[ord(digit)] = codes[ord(letter)]
    # The last byte of a non-ASCII character stands for it; the first is dropped.
    codes[0x80:0xC0] = 27 + np.arange(64) % 4
    return codes


LETTER_CODES = _letter_codes()
NOT_BLANK = ~BLANK_BYTES
SENTENCE_END = byte_table(".!?\n")


@dataclass(frozen=True)
class SpelledWords:
    """A block's words as letter codes, without the punctuation in them."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    #: Where each word ends in the block, for telling its sentence.
    at: np.ndarray


def spell(block: Block) -> SpelledWords:
    codes = LETTER_CODES[block.data]
    before = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(codes > 0, out=before[1:])
    words = find_words(block, NOT_BLANK)
    starts, ends = before[words.starts], before[words.ends]
    some = ends > starts
    starts, ends, rows, at = starts[some], ends[some], words.rows[some], words.ends[some]
    # Runs of three or more single letters become one word.
    single = ends - starts == 1
    joined = np.zeros(len(single) + 1, bool)
    joined[1:-1] = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    if joined.any():
        in_triple = np.zeros(len(joined), bool)
        middle = joined[:-1] & joined[1:]
        in_triple[:-1] |= middle
        in_triple[1:] |= middle
        first = ~(joined & in_triple)[:-1]
        last = np.append(first[1:], True)
        starts, ends, rows, at = starts[first], ends[last], rows[first], at[last]
    return SpelledWords(codes[codes > 0], starts, ends, rows, at)


def altered(word: bytes) -> list[bytes]:
    """Spellings of a word of letter codes that still read like it: one letter more, less or swapped."""
    inner = range(1, len(word))
    more = [word[:i] + bytes([(7 * i + 11 * k + sum(word)) % 26 + 1]) + word[i:] for i in inner for k in range(2)]
    swapped = [word[:i] + word[i + 1 : i + 2] + word[i : i + 1] + word[i + 2 :] for i in inner[:-1]]
    less = [word[:i] + word[i + 1 :] for i in inner[:-1]] if len(word) > 5 else []
    return [w for w in dict.fromkeys([*more, *swapped, *less]) if w != word] if len(word) > 3 else []


def _padded(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words after one another, each between edges and with room for the longest triple."""
    lengths = ends - starts
    places = np.cumsum(lengths + SPAN + 1) - lengths - SPAN - 1
    flat = np.zeros(int((lengths + SPAN + 1).sum()) + SPAN, np.int64)
    flat[places] = flat[places + lengths + 1] = EDGE
    source = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    flat[np.repeat(places + 1 - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = letters[source]
    return flat, places


def _word_sums(table: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word the sum of ``table`` over its triples, by decay, divided by the word's norm.

    ``table`` may have several columns; row 0-0-0 and all with a 0 must be zero.
    """
    flat, places = _padded(letters, starts, ends)
    n = len(flat) - SPAN
    total = np.zeros((n, *table.shape[1:]), table.dtype)
    for a, b, weight in STEPS:
        total += table[(flat[:n] * CODES + flat[a : n + a]) * CODES + flat[b : n + b]] * table.dtype.type(weight)
    sums = np.add.reduceat(total, places, axis=0)
    norm = _norm(ends - starts)
    return sums / (norm if sums.ndim == 1 else norm[:, None])


def _norm(lengths: np.ndarray) -> np.ndarray:
    """Root of the squared weights of a word's triples, were they all different."""
    squares = sum(w * w * np.maximum(lengths + 2 - b, 0) for a, b, w in STEPS)
    return np.sqrt(np.maximum(squares, 1e-9))


def _triples(word: bytes) -> np.ndarray:
    """The word's vector in the kernel's feature space."""
    vector = np.zeros(CODES**3, np.float32)
    flat, _ = _padded(np.frombuffer(word, np.uint8).astype(np.int64), np.array([0]), np.array([len(word)]))
    n = len(flat) - SPAN
    for a, b, weight in STEPS:
        ids = (flat[:n], flat[a : n + a], flat[b : n + b])
        whole = (ids[0] > 0) & (ids[1] > 0) & (ids[2] > 0)
        np.add.at(vector, ((ids[0] * CODES + ids[1]) * CODES + ids[2])[whole], weight)
    return vector / _norm(np.array([len(word)]))[0]


def sentence_words(known: DataFrame) -> DataFrame:
    """For each word how many ``toxic`` and ``clean`` sentences and toxic ``documents`` have it.

    ``known`` has ``text`` and ``label``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for block in text_blocks(batch.column("text"), lower=True):
                words = spell(block)
                if not len(words.rows):
                    continue
                sentence = np.concatenate([[0], np.cumsum(SENTENCE_END[block.data])])[words.at - 1] + words.rows
                hashes = run_hashes(words.letters, words.starts, words.ends)
                order = np.lexsort((sentence, hashes))
                h, s = hashes[order], sentence[order]
                new_word = np.concatenate([[True], h[1:] != h[:-1]])
                counted = new_word | np.concatenate([[True], s[1:] != s[:-1]])
                first = np.flatnonzero(new_word)
                row = words.rows[order]
                is_toxic = labels[block.first_row + row] == 1
                toxic = np.add.reduceat(counted * is_toxic, first)
                documents = np.add.reduceat((new_word | (np.diff(row, prepend=-1) != 0)) * is_toxic, first)
                both = np.add.reduceat(counted.astype(np.int64), first)
                letters = words.letters.astype(np.uint8).tobytes()
                spans = zip(words.starts[order[first]].tolist(), words.ends[order[first]].tolist())
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([letters[a:b] for a, b in spans], pa.binary()), "toxic": toxic.astype(np.int64), "clean": both - toxic,
                    "documents": documents.astype(np.int64),
                })

    found = known.mapInArrow(run, "word binary, toxic long, clean long, documents long")
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "documents")))


def _train(kernel: np.ndarray, signs: np.ndarray, weights: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([kernel, np.ones(len(kernel))])
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    beta = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(rounds):
        rows = x[active] * weights[active, None]
        beta = np.linalg.solve(rows.T @ x[active] + keep, rows.T @ signs[active])
        now = signs * (x @ beta) < 1
        if (now == active).all():
            break
        active = now
    return beta[:-1], float(beta[-1])


def _machine(toxic: list[bytes], clean: list[bytes]) -> tuple[np.ndarray, float]:
    """Triple weights and bias of a machine that tells ``toxic`` from ``clean`` words.

    Half of the landmarks are toxic words, half are spread evenly over the clean ones.
    """
    chosen = [*toxic, *clean]
    half = LANDMARKS // 2
    of_toxic = np.linspace(0, len(toxic) - 1, min(len(toxic), half)).astype(int)
    of_clean = np.linspace(0, len(clean) - 1, min(len(clean), half)).astype(int) + len(toxic)
    landmarks = np.empty((CODES**3, len(of_toxic) + len(of_clean)), np.float32)
    for column, i in enumerate((*of_toxic, *of_clean)):
        landmarks[:, column] = _triples(chosen[i])
    lengths = np.array([len(w) for w in chosen])
    ends = np.cumsum(lengths)
    letters = np.frombuffer(b"".join(chosen), np.uint8).astype(np.int64)
    kernel = np.concatenate([
        _word_sums(landmarks, letters, (ends - lengths)[i : i + 250], ends[i : i + 250]) for i in range(0, len(chosen), 250)
    ])
    values, vectors = np.linalg.eigh(landmarks.T @ landmarks)
    good = values > 1e-4 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weights = PENALTY * np.where(signs > 0, np.sqrt(len(clean) / len(toxic)), 1.0)
    beta, bias = _train(kernel @ root, signs, weights)
    return (landmarks @ (root @ beta)).astype(np.float32), bias


def _logistic(x: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, the last one for the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(beta))
        step = np.linalg.solve(curvature, x.T @ (labels - p) - 0.01 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return beta


@dataclass(frozen=True)
class ToxicityModel:
    """``table`` has the machine's weight for every letter triple.

    ``text_weights`` turn the three values of :meth:`text_values` into log odds.
    """

    table: np.ndarray
    bias: float
    text_weights: np.ndarray | None = None

    @classmethod
    def fit(cls, known: DataFrame, toxic_words: int = TOXIC_WORDS, clean_words: int = CLEAN_WORDS) -> ToxicityModel:
        """From ``text`` and ``label`` of the training documents.

        Starts with the (at most ``toxic_words``) words that stand out most in
        toxic sentences, their altered spellings, and the ``clean_words`` most
        frequent other words.  Each further round adds half as many other words,
        those that the machine finds most toxic.  Only these words reach the driver.
        """
        words = stage(sentence_words(known), "sentence-words")
        totals = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
        if not totals.toxic or not totals.clean:
            raise ValueError("both labels must occur among the training documents")
        share = totals.toxic / (totals.toxic + totals.clean)
        n = F.col("toxic") + F.col("clean")
        surprise = (F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))
        stands_out = words.filter((F.col("toxic") > 0.5 * n) & (surprise > 4)).orderBy(surprise.desc(), "word")
        others = words.filter(F.col("clean") >= 0.5 * n)
        chosen = stands_out.limit(toxic_words).collect()
        toxic = [bytes(r.word) for r in chosen]
        clean = [bytes(r.word) for r in others.orderBy(F.col("clean").desc(), "word").limit(clean_words).collect()]
        if not toxic or not clean:
            raise ValueError("no word tells toxic from other training documents")
        most = max(r.documents for r in chosen)
        common = [bytes(r.word) for r in chosen if r.documents >= ALTERED_SHARE * most]
        spellings = [(w,) for w in dict.fromkeys(a for word in common for a in altered(word))]
        if spellings:
            # An altered spelling that is a word of clean sentences stays clean.
            new = known.sparkSession.createDataFrame(spellings, "word binary").join(others, "word", "left_anti").orderBy("word")
            toxic = list(dict.fromkeys([*toxic, *(bytes(r.word) for r in new.collect())]))
        machine = cls(*_machine(toxic, clean))
        for _ in range(ROUNDS):
            worst = others.withColumn("_value", machine.word_values("word")).filter("_value > -1").orderBy(F.desc("_value"), "word")
            clean = list(dict.fromkeys([*clean, *(bytes(r.word) for r in worst.limit(clean_words // 2).collect())]))
            machine = cls(*_machine(toxic, clean))
        values = F.arrow_udf(lambda t: machine.packed_values(t), T.ArrayType(T.DoubleType()))
        rows = known.select(values("text").alias("values"), "label").collect()
        weights = _logistic(np.array([r["values"] for r in rows]), np.array([r["label"] for r in rows]))
        return cls(machine.table, machine.bias, weights)

    def word_values(self, word: str | Column) -> Column:
        """The machine's value for single words, given as letter codes."""
        def values(words: pa.Array) -> pa.Array:
            lengths = np.array([len(w) for w in words.to_pylist()])
            ends = np.cumsum(lengths)
            letters = np.frombuffer(b"".join(words.to_pylist()), np.uint8).astype(np.int64)
            return pa.array(_word_sums(self.table, letters, ends - lengths, ends) + self.bias, pa.float64())

        return F.arrow_udf(values, T.DoubleType())(word)

    def text_values(self, texts: pa.Array) -> np.ndarray:
        """For each text its worst word's value, and logarithms of its toxic words and of all its words."""
        out = np.tile([NO_WORD, 0.0, 0.0], (len(texts), 1))
        for block in text_blocks(texts, lower=True):
            words = spell(block)
            if len(words.rows):
                _, first, word = np.unique(
                    run_hashes(words.letters, words.starts, words.ends), return_index=True, return_inverse=True
                )
                values = (_word_sums(self.table, words.letters, words.starts[first], words.ends[first]) + self.bias)[word]
                rows, begin = np.unique(words.rows, return_index=True)
                out[block.first_row + rows] = np.column_stack([
                    np.maximum.reduceat(values, begin),
                    np.log1p(np.add.reduceat((values > 0).astype(float), begin)),
                    np.log1p(np.diff([*begin, len(values)])),
                ])
        return out

    def packed_values(self, texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(self.text_values(texts).ravel()), 3).cast(pa.list_(pa.float64()))

    def probability(self, texts: pa.Array) -> np.ndarray:
        odds = self.text_values(texts) @ self.text_weights[:-1] + self.text_weights[-1]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def score(self, text: str | Column) -> Column:
        """The probability that a text is toxic."""
        return F.arrow_udf(lambda t: pa.array(self.probability(t)), T.DoubleType())(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """How likely each document is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).  Returns ``doc_id``,
    ``held_out`` (its label was not learnt from), ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).  Null texts count as empty and are
    scored too; repeated rows are scored each.  Every word of a text counts,
    however long it is, and nothing but the text enters the score.  Without
    documents the result is empty; documents without both labels are an error.
    """
    score = F.lit(0.0) if docs.isEmpty() else ToxicityModel.fit(labelled_texts(docs, labels, "toxic")).score("text")
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that :func:`score_toxicity` would predict as 1.

    All columns stay, whatever their names.  Null and empty texts are clean,
    repeated rows are judged each, and an empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    return docs.filter(ToxicityModel.fit(labelled_texts(docs, labels, "toxic")).score("text") < threshold)
