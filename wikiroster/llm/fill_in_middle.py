"""Turns texts into fill-in-the-middle examples and back, by rotating blocks in place.

A text is cut into prefix, middle and suffix at two token ends.  A marker is set before each
part, and the parts are then brought into order by one rotation, done as three reversals
within the same buffer.  The inverse rotation restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wikiroster.llm.common import slices, table, texts

#: Set before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes exchanged at a time.
CHUNK = 1 << 16


def _reverse(data: np.ndarray) -> None:
    """Reverses ``data`` in place, a chunk from either end at a time."""
    low, high = 0, len(data)
    while high - low > 1:
        n = min(CHUNK, (high - low) // 2)
        front = data[low : low + n].copy()
        data[low : low + n] = data[high - n : high][::-1]
        data[high - n : high] = front[::-1]
        low, high = low + n, high - n


def rotate(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Exchanges the blocks start:cut and cut:stop of ``buffer`` in place."""
    data = np.frombuffer(buffer, np.uint8)
    _reverse(data[start:cut])
    _reverse(data[cut:stop])
    _reverse(data[start:stop])


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space that ends the text."""
    codes = np.frombuffer(text, np.uint8)
    word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    return np.append(ends, len(text)) if len(text) and not word[-1] else ends


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text``, cut at two places, as an example of the form ``psm`` or ``spm``."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(out, middle if form == "psm" else 0, suffix, len(out))
    return out


def restore(example: bytes, form: str) -> bytes:
    """The text that ``example`` was made of."""
    out = bytearray(example)
    if form == "plain":
        return bytes(out)
    # Texts hold no marker of their own, so each is found once; the later block goes back to the front.
    if form == "psm":
        suffix, middle = out.index(SUFFIX), out.index(MIDDLE)
        rotate(out, suffix, middle, len(out))
    else:
        rotate(out, 0, out.index(PREFIX), len(out))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(marker)
        del out[at : at + len(marker)]
    return bytes(out)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def example(key: str, text: bytes, rate: int = 50, suffix_first: int = 80) -> tuple[bytes, int, str, int | None, int | None]:
    """(example, tokens, form, characters of the prefix, of the middle) for a text; ``key`` decides all choices.

    ``rate`` of a hundred texts are rearranged, ``suffix_first`` of a hundred of these with the
    suffix in front.  Texts that are empty or hold a marker stay plain.
    """
    digest = sha256(key.encode()).digest()
    one, two, chosen, order = (int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4))
    ends = np.concatenate(([0], token_ends(text)))
    tokens = len(ends) - 1
    if not text or chosen % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return text, tokens, "plain", None, None
    first, second = sorted((int(ends[one % (tokens + 1)]), int(ends[two % (tokens + 1)])))
    form = "spm" if order % 100 < suffix_first else "psm"
    return bytes(arrange(text, first, second, form)), tokens, form, _characters(text[:first]), _characters(text[first:second])


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``documents`` (doc_id, text, ...) with rearranged texts and columns telling how each was made.

    Adds fim_tokens, fim_form (plain, psm or spm), fim_prefix_chars and fim_middle_chars in place of
    any columns of these names.  A null text becomes an empty one.  Choices depend on ``seed`` and
    doc_id alone, so rows that share an id are cut alike; a null id counts as an id of its own.
    """
    added = [
        StructField("fim_tokens", LongType()), StructField("fim_form", StringType()),
        StructField("fim_prefix_chars", LongType()), StructField("fim_middle_chars", LongType()),
    ]
    rows = documents.drop(*(field.name for field in added))

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pairs = zip(batch["doc_id"].to_pylist(), texts(batch["text"]).cast(pa.binary()).to_pylist())
            found = [example(f"{seed}:{'' if key is None else key}", text, rate, suffix_first) for key, text in pairs]
            text, tokens, form, prefix, middle = zip(*found)
            columns = {name: batch[name] for name in batch.schema.names}
            columns["text"] = pa.array(text, pa.binary()).cast(pa.string(), safe=False)
            new = (pa.array(tokens, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()))
            yield pa.RecordBatch.from_pydict(columns | dict(zip((field.name for field in added), new)))

    return rows.mapInArrow(arranged, StructType([*rows.schema, *added]))


def filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of its example and of the text restored from it."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = batch["text"].cast(pa.binary()).to_pylist()
            back = [restore(text, form) for text, form in zip(made, batch["fim_form"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["fim_tokens"], batch["fim_form"], batch["fim_prefix_chars"], batch["fim_middle_chars"],
                    pa.array([sha256(text).hexdigest() for text in made]), pa.array([sha256(text).hexdigest() for text in back]),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"],
            )

    examples = fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return examples.mapInArrow(measured, schema)
