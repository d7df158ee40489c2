"""Pack tokenised documents into fixed-length training sequences.

Each task places its pieces one after the other with best fit: a piece goes into the
open sequence with the least free space that still holds it. Only a fixed number of
sequences is open at a time, kept in a bitset keyed by free space, so one lookup is a
shift and a lowest-bit test. When a new sequence is needed and all are taken, the
fullest closes.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cinesift.session import materialise
from cinesift.sources.written import fresh_folder, save

#: Id that ends every document.
END = 0
CAPACITY = 2_048
OPEN_SEQUENCES = 65_536
#: Pieces that one packing task takes; each task leaves a few sequences part empty.
PIECES_PER_TASK = 200_000


#: Characters tokenised at a time; their distinct words are merged once.
CHARS_AT_ONCE = 2_000_000
#: How the vocabulary cuts text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class WordTokenizer:
    """Byte-level BPE that merges each distinct word of a set of texts once.

    The split rule always cuts before a single blank between two other characters, so
    words between such blanks can be encoded apart. Texts with longer runs of white
    space, or with a special token in them, are encoded as a whole. The vocabulary is a
    ``tokenizers`` file, and the ids are the ones that library gives.
    """

    def __init__(self, path: str):
        source = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in source.get_added_tokens_decoder().items()}
        # the file writes each byte as a printable character: printable bytes as themselves, others from 256 up
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        byte_of = {c: ord(c) for c in alphabet if ord(c) < 256}
        byte_of |= dict(zip(sorted(alphabet - set(byte_of)), sorted(set(range(256)) - set(byte_of.values()))))
        ranks = {bytes(byte_of[c] for c in t): i for t, i in source.get_vocab(False).items() if t not in self.special}
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.width = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
        self.width[list(ranks.values())] = [len(t) for t in ranks]

    def _whole(self, text: str) -> bytes:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = pa.array(texts, pa.string())
        split = pc.split_pattern(texts, " ")
        bounds, coded = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        first, index = coded.take(pa.array(bounds[:-1])).to_pylist(), coded.indices.to_numpy()
        distinct = coded.dictionary
        plain = pc.and_(pc.equal(pc.utf8_trim_whitespace(distinct), distinct), pc.not_equal(distinct, ""))
        # encode " word word ..." in one go and find where each word's ids end
        words, plain = distinct.filter(plain), plain.to_numpy(zero_copy_only=False)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        ids = self.bpe.encode_to_numpy(" " + joined if len(words) else "", disallowed_special=()).astype("<u4")
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        cuts = np.concatenate([[0], np.searchsorted(np.cumsum(self.width[ids]), ends) + 1])
        start, count = np.zeros((2, len(distinct)), np.int64)
        start[plain], count[plain] = cuts[:-1], np.diff(cuts)
        # lay the ids of all words but each text's first one after the other
        count, odd = count[index], ~plain[index]
        count[bounds[:-1]], odd[bounds[:-1]] = 0, False
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = ids[np.repeat(start[index] - upto[:-1], count) + np.arange(upto[-1])].tobytes()
        odd = np.diff(np.concatenate([[0], np.cumsum(odd)])[bounds]) > 0
        for special in self.special:
            odd |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        cut = (4 * upto[bounds]).tolist()
        return [
            self._whole(texts[i].as_py()) if odd[i] or w[-1:].isspace() else self._whole(w) + ids[cut[i] : cut[i + 1]]
            for i, w in enumerate(first)
        ]


@cache
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(path)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about CHARS_AT_ONCE characters together, one at least."""
    some, size = [], 0
    for t in texts:
        some.append(t)
        size += len(t)
        if size >= CHARS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def tokenize_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32, ids.

    Each document is its ids and an end id. Only longer ones are cut, so that every
    piece but the first is full. A null text is empty and gives the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = array("I", [END]).tobytes()
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in _slices([t.as_py() or "" for t in batch.column(1)]):
                rows, coded = [], [ids + end for ids in tokenizer(path).encode(texts)]
                for ids in coded:
                    n, key = len(ids) // 4, next(keys)
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(key, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                # the pieces follow one another, so their lengths say where each one's ids end
                ends = np.cumsum([0, *columns[3]]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(coded), "<i4"))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([*[pa.array(c, k) for c, k in zip(columns, kinds)], ids], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE)


def best_fit(lengths: list[int], capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES) -> list[tuple[int, int]]:
    """Sequence number and offset of each piece, placed in the given order."""
    placed, free, has, count, made = [], defaultdict(list), 0, 0, 0  # bit f of has: a sequence with f free
    for n in lengths:
        if fits := has >> n:
            space = n + (fits & -fits).bit_length() - 1
            sequence = free[space].pop()
            if not free[space]:
                has ^= 1 << space
        else:
            if count == open_sequences:
                fullest = (has & -has).bit_length() - 1
                free[fullest].pop()
                count -= 1
                if not free[fullest]:
                    has ^= 1 << fullest
            sequence, space = made, capacity
            made, count = made + 1, count + 1
        placed.append((sequence, capacity - space))
        if space > n:
            free[space - n].append(sequence)
            has |= 1 << (space - n)
        else:
            count -= 1
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """The place of every piece: its ``row``, with sequence_id and offset.

    ``pieces`` has row (a different number for each), doc_id, piece, length and ids_crc32. It is split
    evenly into tasks of a bounded number of rows. Long pieces come first, so that short
    ones are left to fill the gaps. The order depends on the rows alone, so a task that
    runs again packs them alike.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        order = [("length", "descending"), *[(name, "ascending") for name in ("doc_id", "piece", "ids_crc32", "row")]]
        table = pa.Table.from_batches(batches).sort_by(order)
        placed = best_fit(table.column("length").to_pylist(), capacity, open_sequences)
        first = TaskContext.get().partitionId() << 32
        where = np.array(placed, np.int64).reshape(-1, 2)
        table = table.select(["row"]).append_column("sequence_id", pa.array(where[:, 0] + first)).append_column("offset", pa.array(where[:, 1]))
        yield from table.to_batches()

    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    slim = pieces.select("row", "doc_id", "piece", "length", "ids_crc32")
    return slim.repartition(tasks).mapInArrow(place, "row bigint, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its ids and its place in a sequence.

    Takes doc_id and text and ignores other columns; ``path`` is a ``tokenizers`` file,
    by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id, offset and ids. A sequence is the ids of its
    pieces, one after the other by offset. Null and empty texts are one piece of one id.
    Repeated rows, and rows without a doc_id, are packed once each. No rows give no rows.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    numbered = tokenize_pieces(docs, path, capacity).withColumn("row", F.monotonically_increasing_id())
    # kept as columns, so that placing the pieces doesn't read their ids
    pieces = save(numbered, fresh_folder(docs.sparkSession, "packing"))
    placed = materialise(pack(pieces, capacity))
    return pieces.join(placed, "row").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")


def sequence_ids(docs: DataFrame, placed: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids as an array.

    ``placed`` comes from ``pack_documents`` on the same ``docs``, whose doc_id must be
    unique. A sequence holds at most ``capacity`` ids, so each group is small.
    """

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        end = array("I", [END]).tobytes()
        coded = [x + end for some in _slices([t.as_py() or "" for t in texts]) for x in tokenizer(path).encode(some)]
        return pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in coded], pa.list_(pa.int32()))

    coded = docs.select("doc_id", ids_of("text").alias("ids")).join(placed.drop("ids"), "doc_id")
    part = F.struct("offset", F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("ids"))
    grouped = coded.select("sequence_id", part.alias("part")).groupBy("sequence_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return grouped.select("sequence_id", F.flatten("parts.ids").alias("ids"))
