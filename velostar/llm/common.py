"""Text and storage helpers the corpus jobs share.

White space is the six ASCII characters space, tab, newline, vertical tab, form feed and carriage
return; lower-casing changes A-Z only. Both keep results independent of locale and Unicode version.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.plans.storage import shared_dir, write_table

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z; pure ASCII strings take the faster built-in."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, in UTF-8 (where both act on ASCII bytes only)."""
    return text.encode().lower().split() if text else []


def crc32_of_id(doc_id: Column) -> Column:
    """crc32 of an id written as text, for splits that stay the same at every corpus size."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder in the cluster's shared folder and read it back.

    Later steps then start from stored rows: they are not computed twice, and a lost executor
    costs no more than its own tasks.
    """
    return write_table(df, f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}")


def small_batches(batches: Iterator[pa.RecordBatch], text_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so much text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // text_bytes)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(first, last - first)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of many texts in a row, and the offsets at which those of each text begin (and the last end)."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    pieces = split.flatten()
    # White space at either end of a text leaves an empty piece there.
    filled = np.not_equal(pc.binary_length(pieces).to_numpy(), 0)
    ends = np.concatenate([[0], np.cumsum(filled)])
    starts = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
    return pieces.filter(pa.array(filled)), starts


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores behind it what no column of ``df`` is called."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
