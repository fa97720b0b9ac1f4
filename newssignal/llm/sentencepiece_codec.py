"""SentencePiece encoding that keeps the source position of every piece, and decoding.

The ids are those of the sentencepiece library. Beside them each piece carries the
byte span of the original text that it came from. For that the text is normalised
as the model says: the longest prefix found in the compiled character map is
replaced, everything else is copied, and every normalised byte remembers its
source byte. Piece lengths, summed over the normalised text, then give the spans.

Null counts as empty; an empty text has only the begin and end ids. A text is
encoded whole, however long. Texts don't affect each other, so repeated rows get
equal results, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from newssignal.llm.tables import read_table, tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
# Texts encoded at once inside a task.
ROWS_AT_ONCE = 256

SPACE = 0x20
SPACE_MARK = "▁".encode()


class CharacterMap:
    """The model's compiled character map: a double-array trie followed by its replacement strings.

    Format: a little-endian 32-bit length of the trie in bytes, its 32-bit units,
    then zero-terminated UTF-8 strings. A unit holds a label (bits 0-7 and 31), a
    leaf flag (bit 8) and an offset (bits 10-30, times 256 when bit 9 is set); a
    leaf's unit holds the place of its replacement string.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.strings = compiled[4 + size:]
        # bytes that can start a match; all others are copied without a look-up
        self.starts = np.array([bool(self.units) and self._step(self._root(), b) is not None for b in range(256)])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def _root(self) -> int:
        return self._offset(self.units[0])

    def _step(self, node: int, byte: int) -> tuple[int, bool] | None:
        at = node ^ byte
        if at >= len(self.units) or self.units[at] & 0x800000FF != byte:
            return None
        unit = self.units[at]
        return at ^ self._offset(unit), bool(unit >> 8 & 1)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End of the longest match that starts at ``at``, and its replacement."""
        node, found = self._root(), None
        for end in range(at, len(text)):
            step = self._step(node, text[end])
            if step is None:
                break
            node, leaf = step
            if leaf:
                found = end + 1, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.strings[found[1]: self.strings.index(b"\0", found[1])]

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text with all replacements made, and the source position of each of its bytes."""
        raw = np.frombuffer(text, np.uint8)
        parts, sources, done = [], [], 0
        for at in np.flatnonzero(self.starts[raw]).tolist():
            if at < done or not (match := self.longest(text, at)):
                continue
            end, new = match
            parts += [raw[done:at], np.frombuffer(new, np.uint8)]
            sources += [np.arange(done, at), np.full(len(new), at)]
            done = end
        return np.concatenate([*parts, raw[done:]]), np.concatenate([*sources, np.arange(done, len(raw))])


class OffsetEncoder:
    """Encodes texts to ids and byte spans, and decodes ids, with one model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = spec.normalizer_spec
        self.suffix = spec.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        length = {kinds.CONTROL: lambda p: 0, kinds.BYTE: lambda p: 1}
        self.lengths = np.array([length.get(p.type, lambda p: len(p.piece.encode()))(p) for p in spec.pieces])

    def alignment(self, text: bytes) -> np.ndarray:
        """Source position of each byte of the normalised text, then the end of the last one."""
        normal, source = self.map.apply(text)
        space, end = normal == SPACE, len(text)
        if self.rules.remove_extra_whitespaces:
            keep = ~(space & np.concatenate(([True], space[:-1]))) if len(space) else ~space
            if space.any() and space[-1] and not space.all():
                last = np.flatnonzero(~space)[-1] + 1
                end = int(source[last])
                keep[last:] = False
            space, source = space[keep], source[keep]
        if not len(source):
            return np.array([end])
        if self.rules.escape_whitespaces:
            source = np.repeat(source, np.where(space, len(SPACE_MARK), 1))
        if self.rules.add_dummy_prefix:
            mark = len(SPACE_MARK) if self.rules.escape_whitespaces else 1
            extra = np.full(mark, end if self.suffix else source[0])
            source = np.concatenate((source, extra) if self.suffix else (extra, source))
        return np.append(source, end)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, starts, ends) of each text, with begin and end ids; spans are bytes of its UTF-8 form."""
        found = self.pieces.encode(texts, add_bos=True, add_eos=True, num_threads=1)
        return [self._with_spans(text, np.array(ids, "<u4")) for text, ids in zip(texts, found, strict=True)]

    def _with_spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        source = self.alignment(text.encode())
        lengths = self.lengths[ids]
        if (ids == self.pieces.unk_id()).any():  # such a piece is as long as the text it stands for
            lengths[1:-1] = [
                1 if self.pieces.is_byte(i) else len(piece.encode())
                for i, piece in zip(ids[1:-1].tolist(), self.pieces.encode(text, out_type=str), strict=True)
            ]
        ends = lengths.cumsum()
        return ids, source[ends - lengths].astype("<u4"), source[ends].astype("<u4")


def encode_text(text: Column, model: bytes) -> Column:
    """Struct of ``ids``, ``starts`` and ``ends``, each packed as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("ids binary, starts binary, ends binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = OffsetEncoder(model)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                found = encoder.encode([t or "" for t in texts.iloc[at:at + ROWS_AT_ONCE]])
                yield pd.DataFrame(
                    [[part.tobytes() for part in row] for row in found], columns=["ids", "starts", "ends"]
                )

    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text that packed ids stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for packed in batches:
            for at in range(0, len(packed), ROWS_AT_ONCE):
                part = packed.iloc[at:at + ROWS_AT_ONCE]
                yield pd.Series([pieces.decode(np.frombuffer(p or b"", "<u4").tolist()) for p in part], dtype=object)

    return decode.asNondeterministic()(ids)


def unpack_ids(packed: bytes) -> np.ndarray:
    """Packed ids, starts or ends as a numpy array."""
    return np.frombuffer(packed, "<u4")


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, packed ``ids``, ``starts`` and ``ends`` of each document."""
    coded = docs.select("doc_id", encode_text(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "coded.*")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of each document."""
    decoded = encode_documents(docs, model).select("doc_id", "ids", decode_ids(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_sentencepiece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; one row of digests for each."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_file(MODEL_FILE, tokenizer_dir))
