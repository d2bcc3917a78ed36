"""Encode and decode whole texts with a byte-level BPE vocabulary, long unsplit text in parallel.

A tokenizer first splits a text, at spaces for instance, and merges bytes only within each split.
Long texts are cut into pieces that are encoded in parallel:

* Where the tokenizer splits anyway, the ids of the pieces simply follow each other.
* Text that it does not split, such as a megabyte of one letter, is cut anywhere, and the ids of two
  halves are joined up a tree. At a join, a window of tokens from both sides is encoded anew, and it
  grows until its first and last tokens are those that the halves have there. Then every two
  neighbouring tokens are ones that BPE puts next to each other, and such a sequence is the encoding
  of its text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from harmonia.llm.tokens import RARE, SPLIT
from harmonia.llm.words import text_slices

#: Characters of a piece. Texts with fewer bytes are encoded whole.
PIECE = 1 << 16
#: The tokenizer always splits between these characters and a space or line feed after them.
CLEAN = re.compile("[0-9A-Za-z](?=[ \n])")
_WINDOW = 8
#: Texts decoded at once.
_ROWS = 256


class ByteBpe:
    """The codec of a tokenizers ``.json`` file that holds a plain byte-level BPE."""

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.own = Tokenizer.from_file(path)
        self.own.no_truncation()
        self.own.no_padding()
        parts = json.loads(self.own.to_str())
        split, model, added = parts["pre_tokenizer"] or {}, parts["model"], parts["added_tokens"]
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if (parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
                or merged != sorted(set(merged))):
            raise ValueError(f"not a plain byte-level BPE with merges in the order of their ids: {path}")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        special = {t["content"]: t["id"] for t in added}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.texts = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for text, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.texts[i] = text
        self._split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizers library gives. It encodes texts with rare characters itself,
        since libraries may split those differently."""
        if RARE.search(text):
            return np.array(self.own.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._split.encode_to_numpy(text, allowed_special="all")

    def encode_unsplit(self, text: str) -> list[int]:
        """The ids of a text, or part of one, that the tokenizer does not split."""
        return self._unsplit.encode_ordinary(text)

    def pieces(self, text: str, size: int = PIECE) -> Iterator[tuple[str, int]]:
        """Cut a text into (piece, kind): 0 for text to be split, 1 for the first part of an unsplit
        stretch and 2 for each further part."""
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            at = 0
            while len(part) - at > size and i % 2 == 0:  # the odd ones are special tokens
                ends = [m.end() for m in CLEAN.finditer(part, at, at + size)]
                if ends:
                    yield part[at: ends[-1]], 0
                    at = ends[-1]
                    continue
                clean = CLEAN.search(part, at + size - 1)
                stop = clean.end() if clean else len(part)
                yield from self._split_pieces(part[at:stop], size)
                at = stop
            if at < len(part):
                yield part[at:], 0

    def _split_pieces(self, text: str, size: int) -> Iterator[tuple[str, int]]:
        """Pieces that end where the tokenizer splits, but not after white space unless it stands alone:
        how much of it belongs to one split depends on what follows."""
        start = last = 0
        for _, (low, high) in self.own.pre_tokenizer.pre_tokenize_str(text):
            if high - low > size:
                if start < low and text[low - 1].isspace():
                    if start < last:
                        yield text[start:last], 0
                    yield text[last:low], 1
                elif start < low:
                    yield text[start:low], 0
                for at in range(low, high, size):
                    yield text[at: min(at + size, high)], 1 if at == low else 2
                start = high
            elif high - start > size and not text[high - 1].isspace():
                yield text[start:high], 0
                start = high
            last = low
        if start < len(text):
            yield text[start:], 0

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two adjoining parts of unsplit text, from the ids of each."""
        size = _WINDOW
        while True:
            low, high = max(len(left) - size, 0), min(size, len(right))
            while low and self._within_character(left[low]):
                low -= 1
            while high < len(right) and self._within_character(right[high]):
                high += 1
            window = self.encode_unsplit(b"".join(self.texts[i] for i in left[low:] + right[:high]).decode())
            if (not low or window[0] == left[low]) and (high == len(right) or window[-1] == right[high - 1]):
                return left[:low] + window + right[high:]
            size *= 2

    def _within_character(self, token: int) -> bool:
        return self.texts[token][0] & 0xC0 == 0x80

    def concatenate(self, parts: list[list[int]]) -> list[int]:
        """Join the ids of the parts of one unsplit stretch, neighbours first."""
        while len(parts) > 1:
            parts = [self.join(*parts[i: i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))


class _Lazy:
    """A codec that each task makes for itself when it first needs it."""

    def __init__(self, path: str) -> None:
        self.path, self.codec = path, None

    def __call__(self) -> ByteBpe:
        self.codec = self.codec or ByteBpe(self.path)
        return self.codec


def _encoder(codec: _Lazy) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(1)):
                ids = [codec().encode(data[bounds[i]: bounds[i + 1]].tobytes().decode()) for i in range(end - row)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), _lists(ids)], ["id", "ids"])
    return run


def _cutter(codec: _Lazy, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for number, (piece, kind) in enumerate(codec().pieces(batch.column(2)[i].as_py(), size)):
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(i, 1) for c in range(2)), pa.array([number]), pa.array([kind], pa.int32()), pa.array([piece])],
                        ["row", "id", "number", "kind", "piece"])
    return run


def _piece_encoder(codec: _Lazy) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                encode = codec().encode_unsplit if batch.column(3)[i].as_py() else codec().encode
                ids = _lists([np.array(encode(batch.column(4)[i].as_py()), np.uint32)])
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, 1) for c in range(4)), ids], ["row", "id", "number", "kind", "ids"])
    return run


def _joiner(codec: _Lazy) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        rows, stretches = rows.sort_by("number"), []
        for kind, ids in zip(rows["kind"].to_pylist(), rows["ids"]):
            ids = ids.as_py()
            stretches.append([ids]) if kind < 2 else stretches[-1].append(ids)
        joined = _lists([np.concatenate([np.array(codec().concatenate(parts), np.uint32) for parts in stretches])])
        return pa.table({"id": rows["id"].slice(0, 1), "ids": joined})
    return run


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """(``id_col``, ids) for every row: the token ids of the whole text, without begin or end tokens.

    The ids are those of the tokenizers library for the same file, which must be readable on
    executors; strings of special tokens become those tokens. NULL and empty texts have no ids.
    Texts of more than ``piece`` bytes are cut into pieces of about as many characters and encoded
    in parallel. Ids may repeat or be missing, and other columns are ignored.
    """
    codec, kind = _Lazy(tokenizer), docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.octet_length("text") > piece
    short = rows.where(~is_long).mapInArrow(_encoder(codec), f"id {kind}, ids array<int>")
    part = f"row long, id {kind}, number long, kind int"
    cut = (rows.where(is_long).select(F.monotonically_increasing_id().alias("row"), "id", "text")
           .mapInArrow(_cutter(codec, piece), f"{part}, piece string"))
    encoded = cut.repartition("row", "number").mapInArrow(_piece_encoder(codec), f"{part}, ids array<int>")
    joined = encoded.groupBy("row").applyInArrow(_joiner(codec), f"id {kind}, ids array<int>")
    return short.union(joined).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(``id_col``, ids, text) for every row of token ids, special tokens included.

    Bytes that are not UTF-8 become U+FFFD. NULL ids, missing and unknown ones give no text.
    """
    codec, kind = _Lazy(tokenizer), tokens.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = None
        for whole in batches:
            texts = texts or pa.array([*codec().texts, b""], pa.large_binary())
            for row in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(row, _ROWS)
                lists = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
                ids, ends = lists.flatten().fill_null(-1).to_numpy(), np.cumsum(np.append(0, lists.value_lengths().to_numpy()))
                spelled = texts.take(pa.array(np.where((ids < 0) | (ids >= len(texts)), len(texts) - 1, ids)))
                at, data = np.frombuffer(spelled.buffers()[1], np.int64)[ends].tolist(), memoryview(spelled.buffers()[2] or b"")
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                    [str(data[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])], pa.string())], ["id", "ids", "text"])

    return (tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col))
