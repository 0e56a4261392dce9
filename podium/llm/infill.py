"""Fill-in-the-middle training texts, cut and reordered in their compressed form.

A text is kept as independent zstandard frames, each with the number of text units
that begin before it. To cut the text, only the frames that hold the cuts are
decompressed; all others move to their new place as they are. As frames that follow
one another are a valid zstandard stream, the result is again one compressed text,
which any reader can stream frame by frame.

A unit is a run of ASCII letters or any other single character.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts by form; a text in plain form stays as it is.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_KIND = np.zeros(256, np.uint8)  # 1: a letter, 2: a byte within a character
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[128:192] = 2

_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress

INFILLED = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.ArrayType(T.BinaryType()))])
DIGESTS = T.StructType([T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())])


def _unit_starts(data: bytes, after_letter: bool) -> np.ndarray:
    """Offsets at which a unit begins; a letter right after another one begins none."""
    kind = _KIND[np.frombuffer(data, np.uint8)]
    starts = kind == 0
    letters = kind == 1
    starts[1:] |= letters[1:] & ~letters[:-1]
    starts[:1] |= letters[:1] & (not after_letter)
    return np.flatnonzero(starts)


def _chars(data: bytes) -> int:
    return len(data) - int(np.count_nonzero(_KIND[np.frombuffer(data, np.uint8)] == 2))


def to_frames(text: str | None, size: int = FRAME_BYTES) -> list[tuple[int, int, int, bytes]]:
    """(units that begin before, units, characters, compressed bytes) of each frame; none for a null or empty text."""
    data = (text or "").encode()
    frames, at, units = [], 0, 0
    while at < len(data):
        end = at + size
        while end < len(data) and data[end] & 0xC0 == 0x80:  # a frame ends between characters
            end += 1
        part = data[at:end]
        n = len(_unit_starts(part, at > 0 and _KIND[data[at - 1]] == 1))
        frames.append((units, n, _chars(part), _pack(part)))
        units, at = units + n, end
    return frames


def _holds_marker(frames: list[bytes]) -> bool:
    tail = b""
    for frame in frames:
        part = tail + _unpack(frame)
        if any(marker in part for marker in (PREFIX, SUFFIX, MIDDLE)):
            return True
        tail = part[-2:]
    return False


def _cut(frames: list[tuple], unit: int) -> tuple[int, int, int]:
    """(frame, bytes of it, characters of the text) before the given unit; the end of the text if there is no such unit."""
    at = bisect_right([f[0] for f in frames], unit) - 1
    before = sum(f[2] for f in frames[:at])
    data = _unpack(frames[at][3])
    after_letter = at > 0 and len(_unit_starts(data, False)) > frames[at][1]
    starts = _unit_starts(data, after_letter)
    inner = unit - frames[at][0]
    offset = int(starts[inner]) if inner < len(starts) else len(data)
    return at, offset, before + _chars(data[:offset])


def _between(frames: list[tuple], start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
    """Compressed frames of the text between two cuts; only frames that a cut divides are compressed anew."""
    parts = []
    for at in range(start[0], end[0] + 1):
        low = start[1] if at == start[0] else 0
        high = end[1] if at == end[0] else None
        if low == 0 and high is None:
            parts.append(frames[at][3])
        elif high is None or high > low:
            data = _unpack(frames[at][3])[low:high]
            if data:
                parts.append(_pack(data))
    return parts


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else int(doc_id)}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def infill(frames: list[tuple], doc_id: int | None, seed: int = 1, share: int = 90, spm_share: int = 20) -> tuple:
    """(units, form, prefix characters, middle characters, output frames) of a framed text."""
    n = frames[-1][0] + frames[-1][1] if frames else 0
    one, two, rearranged, suffix_first = _draws(doc_id, seed)
    packed = [f[3] for f in frames]
    if not n or rearranged % 100 >= share or _holds_marker(packed):
        return n, "plain", None, None, packed
    first, last = (_cut(frames, unit) for unit in sorted((one % (n + 1), two % (n + 1))))
    parts = {
        PREFIX: _between(frames, (0, 0), first[:2]),
        MIDDLE: _between(frames, first[:2], last[:2]),
        SUFFIX: _between(frames, last[:2], (len(frames) - 1, None)),
    }
    form = "spm" if suffix_first % 100 < spm_share else "psm"
    output = [frame for marker in FORMS[form] for frame in (_pack(marker), *parts[marker])]
    return n, form, first[2], last[2] - first[2], output


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an output, frame by frame. A frame that holds just a marker begins a part."""
    if form == "plain":
        yield from map(_unpack, output)
        return
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        data = _unpack(frame) if len(frame) < 64 else b""
        if data in FORMS[form]:
            parts[data] = part = []
        else:
            part.append(frame)
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from map(_unpack, parts[marker])


def _sha256(parts: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, the number of units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row.

    Two cuts, drawn from the seed and doc_id, divide a text into prefix, middle and
    suffix. Nine in ten texts are rearranged so that the middle comes last, one in
    five of these with the suffix first; the others, and texts that are empty or
    hold one of the markers, stay plain. ``output`` has the rearranged text as
    zstandard frames; joined, they are one compressed text.

    A null text counts as empty. Rows with equal doc_id are drawn alike but cut each
    for itself; a null doc_id draws like an empty one. Columns other than doc_id and
    text are not read. An empty table gives no rows.
    """
    @F.pandas_udf(INFILLED)
    def rearranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [infill(to_frames(text), None if pd.isna(i) else i, seed) for i, text in zip(ids, texts)]
        return pd.DataFrame(rows, columns=INFILLED.fieldNames()).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return documents.select("doc_id", rearranged("doc_id", "text").alias("r")).select("doc_id", "r.*")


def _digests(output: list[bytes], form: str) -> tuple[str, str]:
    return _sha256(map(_unpack, output)), _sha256(restored(output, form))


@F.pandas_udf(DIGESTS)
def infill_digests(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
    """SHA-256 of each output's text and of the original text rebuilt from it, streamed frame by frame."""
    return pd.DataFrame(map(_digests, outputs, forms), columns=DIGESTS.fieldNames())
