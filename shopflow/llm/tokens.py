"""Token files: documents as arrays of token ids, each one readable by itself.

A shard holds one zstandard frame per document, in ascending id order. Short documents compress
well on their own because all frames share one dictionary, trained on id arrays; its hash is kept
in every shard and checked when reading. The index (a Parquet table) holds each document's shard,
offset and length, so one document is read without touching its neighbours.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shopflow.llm.store import open_store
from shopflow.llm.text import slices
from shopflow.session import work_path
from shopflow.sources.tables import read_table

MAGIC = b"TOKS0001"
DICTIONARY_BYTES = 64 << 10
#: Documents that the dictionary is trained on, about, and segments of each with their length in
#: ids. The segments are spread evenly over the document.
DICTIONARY_DOCS, SEGMENTS, SEGMENT_IDS = 2000, 8, 512
#: Encoded words kept in a task's memory, about; of more, those that recur stay. Each piece of text
#: is compared with all of them, so beyond this many, encoding rare words again takes less time.
WORDS_KEPT = 400_000
#: Words that are handed to the tokenizer as one text.
WORDS_AT_ONCE = 100
#: Punctuation that ends a word after a plain letter or digit. Other letters may become a letter and
#: a combining mark when they are normalised, and tokenizers join marks to punctuation.
TAIL = r"([A-Za-z0-9])([!-/:-@\[-`{-~]+)([\t-\r ]|$)"


class Encoder:
    """Text to token ids (little-endian 32-bit), remembering the words it has seen.

    Some tokenizers drop white space and never join what it separates, nor a word and the
    punctuation after it; a probe finds out. For those, each distinct word is encoded once.
    Others encode whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        with open(path, encoding="utf-8") as file:
            suffix = json.load(file)["model"].get("end_of_word_suffix")
        parts = ["word", ",", "other", "?!", "word"]
        self.by_word = bool(suffix) and self.ids("word, other?!\n word") == sum(
            map(self.ids, parts), [])
        self.ignores_case = self.ids(ascii_uppercase) == self.ids(ascii_lowercase)
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.recurs = np.zeros(0, dtype=bool)
        # Lower-case letters need no normalising, so the model can have them as they are.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        if self.plain.encode(ascii_lowercase).ids != self.ids(ascii_lowercase):
            self.plain = self.tokenizer
        if self.by_word:
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.ends[[i for t, i in self.tokenizer.get_vocab().items()
                       if t.endswith(suffix)]] = True

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: bytes | None) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes | None]) -> list[bytes]:
        whole, ends, ids = self.split(texts)
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, ids), b"").to_pylist()
        return [whole.get(i, found) for i, found in enumerate(joined)]

    def count(self, texts: list[bytes | None]) -> list[int]:
        """How many ids each text has."""
        whole, ends, ids = self.split(texts)
        sizes = pc.binary_length(ids).to_numpy()
        before = np.append(0, sizes.cumsum(dtype=np.int64))[ends.to_numpy()]
        return [(n + len(whole.get(i, b""))) // 4 for i, n in enumerate(np.diff(before).tolist())]

    def split(self, texts: list[bytes | None]) -> tuple[dict[int, bytes], pa.Array, pa.Array]:
        """The ids of texts that are encoded whole, by position, and of each word of the others.

        Text ``i`` has the words ``ends[i]`` to ``ends[i + 1]``.
        """
        whole = {i: np.array(self.ids(t.decode()), dtype="<u4").tobytes()
                 for i, t in enumerate(texts) if t and (not self.by_word or b"<|" in t)}
        rest = pa.array([b"" if i in whole else t or b"" for i, t in enumerate(texts)], pa.string())
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(rest, TAIL, r"\1 \2\3"))
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary
        if self.ignores_case:  # of other words, some compose to other letters in lower case
            distinct = pc.if_else(pc.string_is_ascii(distinct), pc.ascii_lower(distinct), distinct)
        return whole, words.offsets, self.look_up(distinct).take(found.indices)

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word. When too many are known, only those that came again are kept."""
        if len(self.words) > WORDS_KEPT:
            kept = pa.array(self.recurs)
            self.words, self.word_ids = self.words.filter(kept), self.word_ids.filter(kept)
            self.recurs = np.zeros(len(self.words), dtype=bool)
        places = pc.index_in(words, self.words)
        self.recurs[places.drop_null().to_numpy()] = True
        if places.null_count:
            new = words.filter(places.is_null()).unique()
            new, ids = self.learn(new.to_pylist())
            new = pa.array(new, pa.string())
            places = pc.coalesce(places, pc.add(pc.index_in(words, new), len(self.words)))
            self.words = pa.concat_arrays([self.words, new])
            self.word_ids = pa.concat_arrays([self.word_ids, pa.array(ids, pa.binary())])
            self.recurs = np.append(self.recurs, np.zeros(len(new), dtype=bool))
        return self.word_ids.take(places)

    def learn(self, words: list[str]) -> tuple[list[str], list[bytes]]:
        """The words in another order, and their ids."""
        plain, letters, others = [], [], []
        for word in words:
            (others if not word.isalpha() else
             plain if word.isascii() and word.islower() else letters).append(word)
        done, ids = [], []
        for tokenizer, kind in [(self.plain, plain), (self.tokenizer, letters)]:
            groups = [kind[i:i + WORDS_AT_ONCE] for i in range(0, len(kind), WORDS_AT_ONCE)]
            for group, found in zip(groups, fast(tokenizer, [" ".join(g) for g in groups])):
                found = np.array(found, dtype="<u4")
                cuts = (4 * np.flatnonzero(self.ends[found]) + 4).tolist()
                if len(cuts) == len(group):  # a word of letters ends with its only word-end token
                    found = found.tobytes()
                    done += group
                    ids += [found[a:b] for a, b in zip([0, *cuts], cuts)]
                else:
                    others += group
        ids += [np.array(found, dtype="<u4").tobytes() for found in fast(self.tokenizer, others)]
        return done + others, ids


def fast(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The task's encoder; a worker process keeps it from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def segments(ids: bytes) -> bytes:
    """Short ids whole, of long ones some segments from beginning to end."""
    length = 4 * SEGMENT_IDS
    if len(ids) <= SEGMENTS * length:
        return ids
    starts = np.linspace(0, len(ids) // 4 - SEGMENT_IDS, SEGMENTS).astype(int) * 4
    return b"".join(ids[s:s + length] for s in starts.tolist())


def train_dictionary(docs: DataFrame, tokenizer: str, id_col: str, text_col: str) -> bytes:
    """A zstandard dictionary from a bounded sample; empty if there is too little to learn."""
    total = docs.count()
    place = F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(1 << 20)) / float(1 << 20)
    sample = docs.where(place < min(1.0, DICTIONARY_DOCS / max(1, total))).select(
        F.col(text_col).alias("text"))

    def encode(batches):
        own = encoder(tokenizer)
        for piece in slices(batches, "text"):
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(segments, own.encode_all(texts)), pa.binary())], names=["ids"])

    # Collecting a limited table itself would read it in several rounds, the first with one task.
    found = (sample.mapInArrow(encode, "ids binary").limit(2 * DICTIONARY_DOCS)
             .agg(F.collect_list("ids").alias("ids")).first().ids)
    samples = [bytes(ids) for ids in found if ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, into shards in ascending id order.

    A null text counts as empty. Null ids come first; rows that share an id follow one another.
    A task that is run again writes a new shard, and the index names only the one that counts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(rows, tokenizer, "doc_id", "text")
    store, root = open_store(path)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    shared, end = spark.sparkContext.broadcast(dictionary), np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(tokenizer), compressor(shared.value)
        store, root = open_store(path)
        name, number = f"{uuid.uuid4().hex}.tokens", TaskContext.get().partitionId()
        at, before = len(MAGIC) + 32, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(MAGIC + hashlib.sha256(shared.value).digest())
            for piece in slices(batches, "text"):
                frames, counts = [], []
                for ids in own.encode_all(piece.column("text").cast(pa.binary()).to_pylist()):
                    ids += end
                    frames.append(packer.compress(ids))
                    counts.append(len(ids) // 4)
                sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                n = np.array(counts, dtype=np.int64)
                out.write(b"".join(frames))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([name] * len(n)),
                     pa.array([number] * len(n), pa.int64()), pa.array(at + sizes.cumsum() - sizes),
                     pa.array(sizes), pa.array(before + n.cumsum() - n), pa.array(n)],
                    names=["doc_id", "shard", "shard_no", "offset", "length", "in_shard",
                           "n_tokens"])
                at, before = at + int(sizes.sum()), before + int(n.sum())

    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, f"doc_id {kind}, shard string, shard_no long, offset long, length long, "
                        "in_shard long, n_tokens long")
     .write.parquet(f"{path}/index"))


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=known)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index, with ``start``: the ids of all documents before each one."""
    index = spark.read.parquet(f"{path}/index")
    before = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard_no").agg(F.sum("n_tokens").alias("n")).select(
        "shard_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    # Shards are few. A shuffle of the small index would leave few tasks to read the files.
    return index.join(F.broadcast(shards), "shard_no").withColumn("start", F.col("_before") + F.col("in_shard"))


def read_tokens(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all documents, or of those whose index rows are given.

    ``ids`` are little-endian 32-bit numbers (``numpy.frombuffer(ids, "<u4")``).
    """
    index = read_index(spark, path) if index is None else index
    index = index.select("doc_id", "start", "shard", "offset", "length")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        with store.open_input_file(f"{root}/dictionary") as source:
            dictionary = source.read()
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpacker = zstandard.ZstdDecompressor(dict_data=known)
        head, name, file = MAGIC + hashlib.sha256(dictionary).digest(), None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, ids = batch.slice(first, 1000), []
                for shard, offset, length in zip(*(part.column(c).to_pylist() for c in (
                        "shard", "offset", "length"))):
                    if shard != name:
                        name, file = shard, store.open_input_file(f"{root}/{shard}")
                        if file.read(len(head)) != head:
                            raise ValueError(f"{shard} was written with another dictionary")
                    ids.append(unpacker.decompress(file.read_at(length, offset)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("start"), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(read, f"doc_id {kind}, start long, ids binary")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None,
                end_id: int = 1) -> DataFrame:
    """Write the documents as token files and list each document as read back from them."""
    tokenizer = tokenizer or default_tokenizer()
    path = work_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer, end_id)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
