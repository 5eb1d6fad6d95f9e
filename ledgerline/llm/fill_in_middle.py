"""Fill-in-the-middle training texts: prefix, suffix and middle in another order, and back.

A text is cut at two code points.  Markers are inserted in front of the three
parts, where they stand, and two neighbouring parts then change places in the
same buffer: both are reversed, then the whole stretch is.  The same rotation
the other way round restores the text exactly.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import blocks
from ledgerline.plans.inputs import table

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
#: Orders of the parts: prefix-suffix-middle, suffix-prefix-middle, or the text as it is.
PSM, SPM, PLAIN = "psm", "spm", "plain"


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:end]`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four repeatable 32-bit draws for a document; a null id counts as an empty one."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def rearrange(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    """``text`` in ``form``, cut at two byte offsets; it must hold none of the markers."""
    if form == PLAIN:
        return text
    buffer, (a, b) = bytearray(text), cuts
    for at, marker in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[at:at] = marker
    a, b = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    rotate(buffer, a if form == PSM else 0, b, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` turned into ``output``."""
    if form == PLAIN:
        return output
    buffer, middle = bytearray(output), output.rindex(MIDDLE)
    if form == PSM:
        start = output.index(SUFFIX)
        rotate(buffer, start, middle, len(buffer))
    else:
        rotate(buffer, 0, output.index(PREFIX), len(buffer))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.rindex(marker)
        del buffer[at : at + len(marker)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every row's text rearranged: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    Cuts and form depend on ``seed`` and ``doc_id`` alone.  ``plain_percent``
    of the texts stay as they are; ``spm_percent`` of the others begin with the
    suffix.  Texts that are empty or hold a marker stay plain too, and a null
    text counts as empty.  ``n`` and the lengths of the parts count code
    points; plain texts have no parts.  Repeated rows give repeated results.
    """

    def convert(batches):
        for block in blocks(batches):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                text = text or b""
                # Code points begin at every byte that does not continue one.
                begins = np.append(np.flatnonzero(np.frombuffer(text, np.int8) >= -64), len(text))
                n, (h1, h2, h3, h4) = len(begins) - 1, draws(doc_id, seed)
                a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
                form = SPM if h4 % 100 < spm_percent else PSM
                if not text or h3 % 100 >= 100 - plain_percent or any(m in text for m in MARKERS):
                    form = PLAIN
                parts = (None, None) if form == PLAIN else (a, b - a)
                rows.append((doc_id, n, form, *parts, rearrange(text, (begins[a], begins[b]), form)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    columns = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    parts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(convert, columns)
    return parts.withColumn("output", F.col("output").cast("string"))


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``restored``, the text rebuilt from ``output`` and ``form``."""

    def convert(batches):
        for block in blocks(batches, "output"):
            texts = [restore(o, f) for o, f in zip(block.column("output").to_pylist(), block.column("form").to_pylist())]
            yield block.append_column("restored", pa.array(texts, pa.binary()))

    columns = [F.col(c).cast("binary").alias(c) if c == "output" else F.col(c) for c in rearranged.columns]
    fields = ", ".join(f"{c} {'binary' if c == 'output' else t}" for c, t in rearranged.dtypes)
    restored = rearranged.select(*columns).mapInArrow(convert, f"{fields}, restored binary")
    return restored.withColumns({c: F.col(c).cast("string") for c in ("output", "restored")})


def middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, parts and digests of every document's rearranged and restored text."""
    done = restore_texts(fill_in_middle(table(spark, tables_dir, "documents")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


# The same rows by slicing instead of rotating; the restored text is the input itself.
MIDDLE_TEXTS_SQL = """
WITH h AS (
  SELECT doc_id, coalesce(text, '') AS t, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS d FROM documents),
c AS (
  SELECT *, ('0x' || d[1:8])::BIGINT % (n + 1) AS x, ('0x' || d[9:16])::BIGINT % (n + 1) AS y,
         CASE WHEN t = '' OR contains(t, '<P>') OR contains(t, '<S>') OR contains(t, '<M>')
                OR ('0x' || d[17:24])::BIGINT % 100 >= 90 THEN 'plain'
              WHEN ('0x' || d[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM h),
p AS (
  SELECT *, least(x, y) AS a, greatest(x, y) AS b, substring(t, 1, least(x, y)) AS pre,
         substring(t, least(x, y) + 1, greatest(x, y) - least(x, y)) AS mid, substring(t, greatest(x, y) + 1) AS suf
  FROM c)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN t
                        WHEN 'psm' THEN '<P>' || pre || '<S>' || suf || '<M>' || mid
                        ELSE '<S>' || suf || '<P>' || pre || '<M>' || mid END) AS output_sha256,
       sha256(t) AS restored_sha256
FROM p
"""
