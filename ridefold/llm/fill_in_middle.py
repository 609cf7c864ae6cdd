"""Fill-in-the-middle examples: texts rearranged so that a model learns to fill gaps.

A text is cut into lines, and two random cuts between lines part it into prefix,
middle and suffix. These are written in the order prefix, suffix, middle ("psm") or
suffix, prefix, middle ("spm"), each behind a sentinel of its own.

Every Arrow batch is rearranged as a whole by column operations: split the texts
into lists of lines, flatten these with the number of their text, count each line's
place in its text, pick the lines of each part by it, and join them again.

The random numbers of a document come from a digest of its key, so it is cut alike
in every run and on every executor. Repeated rows give repeated results, a null key
counts as an empty one. Null texts count as empty. Empty texts, and those that hold a
sentinel themselves, stay as they are ("plain").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<S>", "<M>")  # of prefix, suffix and middle
PARTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
SLICE_BYTES = 32 << 20
TEXT = pa.large_string()


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``size`` bytes of text; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, at = np.cumsum(lengths), 0
    while at < len(batch):
        before = ends[at] - lengths[at]
        stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def _joined(lines: pa.Array, owners: np.ndarray, chosen: np.ndarray, count: int) -> pa.Array:
    """The chosen lines of each of ``count`` texts, joined."""
    offsets = np.append(0, np.cumsum(np.bincount(owners[chosen], minlength=count))).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), lines.filter(pa.array(chosen))), pa.scalar("", TEXT))


def rearrange(texts: pa.Array, draws: list[np.ndarray], rate: int, spm_rate: int,
              sentinels: tuple[str, str, str] = SENTINELS) -> dict[str, pa.Array]:
    """``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every text.

    ``draws`` has four random whole numbers for each text: two for the cuts, then one
    each that is held, by its last two digits, against ``rate`` and ``spm_rate``.
    """
    texts = pc.fill_null(texts.cast(TEXT), "")
    pieces = pc.split_pattern(texts, "\n")
    owners, lines = pc.list_parent_indices(pieces).to_numpy(), pc.list_flatten(pieces)
    # Every piece but a text's last ended in a line break; a last one without a letter is no line.
    sizes = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = place == sizes[owners] - 1
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), "", "\n").cast(TEXT),
                                        pa.scalar("", TEXT))
    units = sizes - np.bincount(owners[last & (pc.binary_length(lines).to_numpy() == 0)], minlength=len(texts))
    first, second = (draw % (units + 1) for draw in draws[:2])
    begin, end = np.minimum(first, second)[owners], np.maximum(first, second)[owners]
    parts = {"prefix": _joined(lines, owners, place < begin, len(texts)),
             "middle": _joined(lines, owners, (place >= begin) & (place < end), len(texts)),
             "suffix": _joined(lines, owners, place >= end, len(texts))}

    plain = (units == 0) | (draws[2] % 100 >= rate)
    for sentinel in sentinels:
        plain |= pc.match_substring(texts, sentinel).to_numpy(zero_copy_only=False)
    form = np.where(plain, "plain", np.where(draws[3] % 100 < spm_rate, "spm", "psm"))
    mark = dict(zip(("prefix", "suffix", "middle"), sentinels, strict=True))
    written = {name: pc.binary_join_element_wise(
        *(x for part in order for x in (pa.scalar(mark[part], TEXT), parts[part])),
        pa.scalar("", TEXT)) for name, order in PARTS.items()}
    output = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(form == "spm"), written["spm"], written["psm"]))
    length = lambda part: pc.if_else(pa.array(plain), None, pc.utf8_length(parts[part]).cast(pa.int64()))
    return {"n_units": pa.array(units.astype(np.int64)), "form": pa.array(form, pa.string()),
            "prefix_chars": length("prefix"), "middle_chars": length("middle"), "output": output}


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   sentinels: tuple[str, str, str] = SENTINELS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_units`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` (code points,
    null if plain) and ``output`` of every whole text.

    ``rate`` of 100 texts are rearranged, and of these ``spm_rate`` of 100 with the suffix
    first. ``sentinels`` stand before prefix, suffix and middle.
    """
    _check(sentinels)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}")
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            made = rearrange(batch.column(1), [batch.column(2 + i).to_numpy() for i in range(4)], rate, spm_rate, sentinels)
            made["output"] = made["output"].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *made.values()], names=[key, *made])

    return docs.select(key, F.col(text), *map(draw, range(4))).mapInArrow(
        run, f"`{key}` {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def _check(sentinels: tuple[str, str, str]) -> None:
    """Sentinels must be found again where they were written, whatever stands around them."""
    pairs = [(a, b, i == j) for i, a in enumerate(sentinels) for j, b in enumerate(sentinels)]
    if any((b in a and not same) or any(a.endswith(b[:n]) for n in range(1, len(b))) for a, b, same in pairs):
        raise ValueError("no sentinel may hold another one, or begin as one ends")


def restored(output: Column | str, form: Column | str, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original text of an example."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    pattern = "|".join("\\Q" + s + "\\E" for s in sentinels)
    part = lambda order, name: F.get(F.split(output, pattern, -1), F.lit(1 + order.index(name)))
    text = F.lit(None).cast("string")
    for name, order in PARTS.items():
        text = F.when(form == name, F.concat(*(part(order, p) for p in ("prefix", "middle", "suffix")))).otherwise(text)
    return F.when(form == "plain", output).otherwise(text)
