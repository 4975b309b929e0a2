"""Language identification of whole texts, with the spans of mixed-language text.

The model is a table of log-probabilities: byte n-grams of words (hashed into a fixed number of
buckets) by language, counted by Spark over labelled documents. To label a text, each word's
script first narrows the languages that it can be in; its n-grams then score those languages; and
a Viterbi pass over the words finds the labels with the greatest total score, where every change
of language costs a penalty. The pass runs over all documents of a batch side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from shopflow.llm.text import annotate, slices
from shopflow.sources.tables import read_table

#: Buckets of hashed n-grams; with the number of languages this bounds the model's size.
BUCKETS = 1 << 16
#: Lengths of the n-grams, in bytes; a word's first and last n-gram hold a boundary mark.
ORDERS = (2, 3, 4)
#: Labelled documents that the model is fitted on, for each language, about.
DOCS_PER_LANGUAGE = 4000
#: Cost of a change of language between two words, in nats.
SWITCH_PENALTY = 15.0
#: Scores of words kept in a task's memory before they are forgotten and computed anew.
WORDS_KEPT = 400_000
#: Words whose n-grams are held at once; each byte of a word takes about a hundred bytes there.
WORDS_AT_ONCE = 50_000
NO_LANGUAGE = "und"

#: First code points of the scripts' blocks; 0 stands for characters of no script.
SCRIPTS = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0),   # 1 Latin
    (0x00C0, 1), (0x0250, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4),   # 2 Greek, 3 Cyrillic
    (0x0590, 5), (0x0600, 6), (0x0700, 0), (0x0900, 7), (0x0980, 8),   # 4 Armenian, 5 Hebrew
    (0x0A00, 9), (0x0B80, 10), (0x0C00, 9), (0x0E00, 11), (0x0E80, 9),  # 6 Arabic, 7 Devanagari
    (0x10A0, 12), (0x1100, 13), (0x1200, 9), (0x1E00, 1), (0x1F00, 2),  # 8 Bengali, 9 other Asian
    (0x2000, 0), (0x3040, 14), (0x3100, 9), (0x3400, 15), (0xA000, 9),  # 10 Tamil, 11 Thai
    (0xAC00, 13), (0xD7B0, 0), (0xF900, 15), (0xFB00, 0),  # 12 Georgian, 13 Hangul, 14 kana, 15 Han
]
N_SCRIPTS = 16


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode()))


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams as (word number, bucket), and each word's script."""
    data = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.append(np.repeat(np.arange(len(words)), lengths + 1), len(words))
    owners, buckets = [], []
    for n in ORDERS:
        size = max(0, len(data) - n + 1)
        key, inside = np.full(size, n, dtype=np.uint32), np.ones(size, dtype=bool)
        for k in range(n):
            key = key * np.uint32(0x01000193) ^ data[k:k + size]
            if 0 < k < n - 1:
                inside &= data[k:k + size] != 0
        inside &= owner[:size] < len(words)
        owners.append(owner[:size][inside])
        buckets.append((key ^ key >> np.uint32(15))[inside] % BUCKETS)
    follow = np.append(data[1:], [0, 0]) & 63
    points = np.where(data < 0x80, data, 0)
    two, three = (data >= 0xC0) & (data < 0xE0), (data >= 0xE0) & (data < 0xF0)
    points[two] = ((data & 31) << 6 | follow[:-1])[two]
    points[three] = ((data & 15) << 12 | follow[:-1] << 6 | follow[1:])[three]
    firsts, scripts = np.array(SCRIPTS).T
    script = scripts[np.searchsorted(firsts, points, side="right") - 1]
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64)
    return (np.concatenate(owners), np.concatenate(buckets).astype(np.int64),
            np.maximum.reduceat(script, starts) if len(words) else np.zeros(0, np.int64))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # by bucket and language
    allowed: np.ndarray  # by script and language: 0, or minus a large number

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word in each language, against the mean of the languages."""
        scores = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        for i in range(0, len(words), WORDS_AT_ONCE):
            scores[i:i + WORDS_AT_ONCE] = self._scores(words[i:i + WORDS_AT_ONCE])
        return scores

    def _scores(self, words: list[bytes]) -> np.ndarray:
        owner, bucket, script = word_features(words)
        scores = np.stack([np.bincount(owner, self.weights[bucket, k], len(words))
                           for k in range(len(self.languages))], axis=1) / len(ORDERS)
        scores -= scores.mean(axis=1, keepdims=True)
        scores[script == 0] = 0
        return scores + self.allowed[script]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Fit the model on about ``docs_per_language`` documents of each non-null language.

    The documents are chosen by a hash of their id and text length, so a rerun chooses the same.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                        F.col(id_col).alias("id")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("lang").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([NO_LANGUAGE], np.zeros((BUCKETS, 1)), np.zeros((N_SCRIPTS, 1)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items()
                           for x in (k, min(1.0, docs_per_language / n))])
    place = F.pmod(F.xxhash64("id", F.length("text")), F.lit(1 << 20)) / float(1 << 20)

    def count(batches):
        totals = {}
        for piece in slices(batches, "text"):
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            by_language = {}
            for language, text in zip(piece.column("lang").to_pylist(), texts):
                by_language.setdefault(language, []).extend(words_of(text))
            for language, words in by_language.items():
                found = totals.setdefault(language, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                for i in range(0, len(words), WORDS_AT_ONCE):
                    _, bucket, script = word_features(words[i:i + WORDS_AT_ONCE])
                    found += np.bincount(np.concatenate([bucket, BUCKETS + script]),
                                         minlength=len(found))
        for language, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                names=["lang", "bucket", "n"])

    counts = (known.where(place < share[F.col("lang")]).select("lang", "text")
              .mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    table = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    rare = scripts < 0.001 * np.maximum(1, scripts[1:].sum(axis=0))
    rare[0] = False
    rare[rare.all(axis=1)] = False  # a script that no language uses says nothing
    return Model(languages, np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS)),
                 np.where(rare, -30.0, 0.0))


def best_labels(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                penalty: float) -> np.ndarray:
    """The best label of every word; ``scores`` holds the sequences one after another."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    n_labels = scores.shape[1]
    came_from = np.zeros(scores.shape, dtype=np.int16)
    state = np.zeros((len(starts), n_labels), dtype=np.float32)
    own = np.arange(n_labels, dtype=np.int16)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    for t, k in enumerate(active.tolist()):
        now, rows = state[:k], starts[:k] + t
        best = now.argmax(axis=1)
        change = now[np.arange(k), best][:, None] - penalty
        came_from[rows] = np.where(change > now, best[:, None], own)
        state[:k] = np.maximum(now, change) + scores[rows]
    label = np.zeros(len(scores), dtype=np.int16)
    last = state.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        rows = starts[:k] + t
        label[rows] = last[:k]
        last[:k] = came_from[rows, last[:k]]
    return label


RESULT = (StructType().add("lang_pred", StringType()).add("score", DoubleType())
          .add("spans", ArrayType(StructType().add("lang", StringType())
                                  .add("first_word", LongType()).add("n_words", LongType()))))


def identify(docs: DataFrame, model: Model, text_col: str = "text",
             keep: list[str] | None = None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each document.

    ``lang_pred`` is the language of most of the text, ``score`` its share (0 to 1), and
    ``spans`` the runs of words in one language, in order. A text that is null or has no letter
    is ``und`` with score 0 and no spans. ``keep`` names the columns to return (default: all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        known, table, size = {}, np.zeros((WORDS_KEPT, len(shared.value.languages)), "f4"), [0]

        def look_up(words):
            new = [w for w in set(words) if w not in known]
            if size[0] + len(new) > len(table):
                known.clear()
                size[0], new = 0, list(set(words))
                if len(new) > len(table):  # one very long text
                    place = dict(zip(new, range(len(new))))
                    return shared.value.word_scores(new)[[place[w] for w in words]]
            if new:
                table[size[0]:size[0] + len(new)] = shared.value.word_scores(new)
                known.update(zip(new, range(size[0], size[0] + len(new))))
                size[0] += len(new)
            return table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

        def label(texts):
            split = [words_of(t) for t in texts]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            starts = np.cumsum(lengths) - lengths
            words = [w for ws in split for w in ws]
            labels = best_labels(look_up(words), starts, lengths, penalty)
            weight = np.fromiter(map(len, words), np.float64, len(words))
            names = shared.value.languages
            out = [], [], []
            for text, first, n in zip(texts, starts.tolist(), lengths.tolist()):
                if not n or not has_letter(text):
                    row = NO_LANGUAGE, 0.0, []
                else:
                    own = labels[first:first + n]
                    shares = np.bincount(own, weight[first:first + n], len(names))
                    edges = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [n]]).tolist()
                    row = (names[int(shares.argmax())], float(shares.max() / shares.sum()),
                           [{"lang": names[own[a]], "first_word": a, "n_words": b - a}
                            for a, b in zip(edges, edges[1:])])
                for column, value in zip(out, row):
                    column.append(value)
            return out
        return label

    return annotate(docs, text_col, RESULT, prepare, keep)


def keep_known_languages(docs: DataFrame, least_share: float = 0.0) -> DataFrame:
    """``docs`` without rows that have no language, or none that makes up that share.

    The model learns from the rows that state a language. If none does, languages cannot be told
    apart, and only texts that are null or have no letter go. All columns are kept as they are.
    """
    # The other columns go together, so that none is replaced by a column of the result.
    others = [docs[c] for c in docs.columns if c != "text"]
    rows, model = docs.select(F.struct(*others).alias("row"), "text"), learn(docs)
    found = identify(rows, model, keep=["row", "text"])
    known = (F.size("spans") > 0 if model.languages == [NO_LANGUAGE]
             else F.col("lang_pred") != NO_LANGUAGE)
    return found.where(known & (F.col("score") >= least_share)).select(
        [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(docs.where(~held_out))
    found = identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                        F.size("spans").cast("long").alias("n_spans"))
