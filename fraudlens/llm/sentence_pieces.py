"""SentencePiece encoding and decoding for merge-type (BPE) models, by a table of prefixes.

Two pieces are *compatible* if merging their joint text gives just those two. A sequence of pieces
is the encoding of its text exactly if all neighbours are compatible. So of the pieces that end a
prefix, which an automaton lists, one alone is compatible with the last piece of what precedes it.
A table of these last pieces, read backwards, is the encoding, in time linear in the text.
"""

import math
import re
import weakref
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from fraudlens.llm.arrays import (
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
)
from fraudlens.llm.memo import MemoizedFunction, encode_in_parts
from fraudlens.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    iter_chunk_bounds,
    map_batches,
    map_texts,
)

_SPACE_MARK = "▁"
_MAX_CACHED_PAIRS = 500_000
_CHUNK_BYTES = 2 * 2**20


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Give each row its ``doc_id`` and the ``ids`` of its whole text, without begin or end ids.

    With ``round_trip``, ``decoded`` holds what those ids decode to. A null or empty text has no
    ids. Repeated rows and rows without an id are encoded like any other. A model that the table
    cannot reproduce, such as one of the unigram type, raises ``ValueError``.
    """
    model = Path(model_path).read_bytes()
    PieceEncoder(model).check()

    def worker() -> Callable:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model) if round_trip else None

        def columns(texts: pa.Array) -> Sequence:
            ids = encoder.encode(texts)
            return [ids, decoder.decode(ids)] if decoder else [ids]

        return columns

    fields = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, worker, fields, chunk_bytes=_CHUNK_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn each row's ``ids`` into ``text``; null ids and those outside the model are skipped."""
    model = Path(model_path).read_bytes()

    def task(batches: Batches) -> Iterator[Sequence]:
        decoder = PieceDecoder(model)
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in iter_chunk_bounds(lengths, CHUNK_BYTES):
                yield batch["doc_id"][start:end], decoder.decode(
                    batch["ids"][start:end]
                )

    rows = encoded.select("doc_id", array_compact("ids").alias("ids"))
    return map_batches(rows, task, "doc_id long, text string")


class _PieceCompatibilityCache(dict):
    """Whether one piece may follow another, worked out on first use.

    The key is ``left * len(pieces) + right``. The last piece is empty, for the start of a text.
    """

    def __init__(self, pieces: Sequence[str], scores: dict[str, float]) -> None:
        self._pieces = pieces
        self._scores = scores
        self._histories = {}

    def __missing__(self, pair: int) -> bool:
        if len(self) > _MAX_CACHED_PAIRS:
            self.clear()
        left, right = divmod(pair, len(self._pieces))
        self[pair] = verdict = self._stay_apart(self._pieces[left], self._pieces[right])
        return verdict

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the merges of both pieces, and see whether one across their border comes first."""
        later = self._history(right)
        if later[-1][0] != right or not left:
            return later[-1][0] == right
        earlier = iter(self._history(left))
        later = iter(later)
        (_, last, on_left), (first, _, on_right) = next(earlier), next(later)
        while True:
            across = self._scores.get(last + first, -math.inf)
            if across > on_left and across >= on_right:
                return False
            if on_right > on_left:
                first, _, on_right = next(later)
            elif on_left > -math.inf:
                _, last, on_left = next(earlier)
            else:
                return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """The first part, the last part and the score of the next merge, as a piece is merged."""
        if piece not in self._histories:
            parts, history = list(piece), []
            while not history or history[-1][2] > -math.inf:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
                ]
                history.append(
                    (parts[0], parts[-1], best := max(scores, default=-math.inf))
                )
                if scores:
                    at = scores.index(best)
                    parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._histories[piece] = history
        return self._histories[piece]


class PieceEncoder:
    """Encodes texts inside a task. The library supplies the vocabulary and the normalisation."""

    def __init__(self, model: bytes) -> None:
        self._library = library = SentencePieceProcessor(model_proto=model)
        numbers = list(range(library.get_piece_size()))
        self._pieces = [*library.id_to_piece(numbers), ""]
        self._lengths = [len(piece) for piece in self._pieces]
        kinds = (
            library.is_control,
            library.is_unknown,
            library.is_byte,
            library.is_unused,
        )
        special = np.any([kind(numbers) for kind in kinds], axis=0)
        self._plain = {
            self._pieces[number]: number for number in np.flatnonzero(~special).tolist()
        }
        scores = library.get_score(list(self._plain.values()))
        self._compatible = _PieceCompatibilityCache(
            self._pieces, dict(zip(self._plain, scores))
        )
        self._alphabet = frozenset(piece for piece in self._plain if len(piece) == 1)
        self._byte_ids = library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])

        self._automaton = ahocorasick.Automaton()
        for piece, number in self._plain.items():
            self._automaton.add_word(piece, (number, -len(piece)))
        self._automaton.make_automaton()

        joined = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._plain), np.uint8
        )
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[joined[:-1], joined[1:]] = False
        self._may_cut[:, 0x80:0xC0] = False
        # A strong reference would keep these tables alive long after their task.
        encoder = weakref.proxy(self)
        self._memo = MemoizedFunction(lambda parts: encoder._encode_parts(parts))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        normal = [
            self._library.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return encode_in_parts(pa.array(normal, pa.binary()), self._may_cut, self._memo)

    def check(self) -> None:
        """Refuse a model without byte fallback, or one whose own pieces come out differently."""
        pieces = list(self._plain)
        probes = [*pieces[:500], *map("".join, zip(pieces[::50], pieces[::-50]))]
        usable = self._library.is_byte(self._byte_ids[0]) and self._alphabet >= {
            *"".join(pieces)
        }
        if not usable or self.encode(
            pa.array(probes)
        ).to_pylist() != self._library.encode(probes):
            raise ValueError(
                "need a BPE model with byte fallback and no user-defined symbols"
            )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        texts = parts.cast(pa.string()).to_numpy(zero_copy_only=False)
        known = self._alphabet
        ids = [
            self._by_table(t) if known.issuperset(t) else self._with_bytes(t)
            for t in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _by_table(self, text: str) -> list[int]:
        """Find the last piece of every prefix, then follow those pieces back from the end."""
        compatible = self._compatible
        size = len(self._pieces)
        lengths = self._lengths
        last, solved = [size - 1], 0
        for end, (piece, back) in self._automaton.iter(text):
            if end == solved and compatible[last[back] * size + piece]:
                last.append(piece)
                solved += 1
        ids = []
        while solved:
            ids.append(last[solved])
            solved -= lengths[last[solved]]
        return ids[::-1]

    def _with_bytes(self, text: str) -> list[int]:
        """Spell the characters that the model lacks as their UTF-8 bytes."""
        ids = []
        for known, characters in groupby(text, self._alphabet.__contains__):
            run = "".join(characters)
            ids += (
                self._by_table(run)
                if known
                else [self._byte_ids[b] for b in run.encode()]
            )
        return ids


class PieceDecoder:
    """Decodes ids inside a task."""

    def __init__(self, model: bytes) -> None:
        self._library = library = SentencePieceProcessor(model_proto=model)
        numbers = list(range(library.get_piece_size()))
        surfaces = [
            (
                bytes.fromhex(piece[3:-1])
                if is_byte
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(
                library.id_to_piece(numbers), library.is_byte(numbers)
            )
        ]
        surfaces[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self._silent = np.append(library.is_control(numbers), True)
        self._surfaces = pc.if_else(self._silent, b"", pa.array([*surfaces, b""]))

    def decode(self, ids: pa.Array) -> list[str]:
        """The text of each list of ids; a byte that forms no character gives U+FFFD."""
        ids, offsets = unpack_list_array(ids)
        ids = np.minimum(ids.astype(np.uint64), len(self._surfaces) - 1).view(np.int64)
        (data, bounds), silent = (
            unpack_binary_array(self._surfaces.take(ids)),
            self._silent[ids],
        )
        texts = []
        for start, end in pairwise(offsets.tolist()):
            cuts = bounds[[start, *(start + np.flatnonzero(silent[start:end])), end]]
            text = "".join(
                _decode_utf8_lenient(data[low:high].tobytes())
                for low, high in pairwise(cuts)
            )
            if text.startswith(" "):
                # The space that the model puts before a text is missing from a lone piece too.
                first = int(ids[start + silent[start:end].argmin()])
                text = text[
                    self._library.decode([first]).encode() != self._surface(first) :
                ]
            texts.append(text)
        return texts

    def _surface(self, number: int) -> bytes:
        return self._surfaces[number].as_py()


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
