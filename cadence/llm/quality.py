"""Text quality from compression: a text resembles the labelled texts that help to compress it.

Two zstandard dictionaries hold pieces of labelled good and bad texts. Every text is compressed
block by block with either one; the difference of the compressed sizes, normalised by the text's
length, becomes a probability through a logistic calibration on labelled texts that are in neither
dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.learning import LogisticModel, fit_logistic, labelled_sample

#: Bytes compressed at a time. Small enough that a long text cannot serve as its own dictionary.
BLOCK_BYTES = 4096
LEVEL = 3
#: Bytes of a text that stand together in a dictionary, about.
PIECE_BYTES = 125


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    calibration: LogisticModel


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False, write_checksum=False
    )


def size_features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size difference per byte, difference against the compressed size, and compressibility.

    The difference is positive when the good dictionary compresses the text better. Null and empty
    texts give zeros.
    """
    with_good, with_bad = _compressor(good), _compressor(bad)
    rows = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        g = b = 0
        for start in range(0, len(raw), BLOCK_BYTES):
            block = raw[start : start + BLOCK_BYTES]
            g += len(with_good.compress(block))
            b += len(with_bad.compress(block))
        rows[i] = (b - g) / (len(raw) + 50), (b - g) / (b + g + 30), g / (len(raw) + 50)
    return rows


def _spread(text: bytes, size: int) -> bytes:
    """`size` bytes of a text, in pieces from its beginning to its end."""
    if len(text) <= size:
        return text
    count = max(2, size // PIECE_BYTES)
    length = size // count
    return b"".join(text[at : at + length] for i in range(count) for at in [i * (len(text) - length) // (count - 1)])


def _dictionary(texts: list[str], size: int) -> bytes:
    """Equal shares of the texts, cut to `size` bytes in all; at least 300 bytes of each text used."""
    share = max(300, size // max(1, len(texts)) - 1)
    return b"\n".join(_spread(t.encode("utf-8", "replace"), share) for t in texts)[:size]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows_per_class: int = 4000,
    dictionary_bytes: int = 1_000_000,
) -> QualityModel:
    """Builds the dictionaries from two thirds of a bounded labelled sample and calibrates on the rest.

    `rows_per_class` bounds the sample, whatever the size of the corpus. A dictionary has pieces from the
    beginning to the end of each text, with equal shares of `dictionary_bytes`: about 375 bytes when the
    sample is full. Calibration reads whole texts, as scoring does.
    """
    sample = labelled_sample(docs, labels, label, rows_per_class)
    build = [row for i, row in enumerate(sample) if i % 3]
    check = sample[::3]
    good = _dictionary([t for t, y in build if y == 1], dictionary_bytes)
    bad = _dictionary([t for t, y in build if y == 0], dictionary_bytes)
    if not good or not bad:
        return QualityModel(b"good text", b"bad text", fit_logistic(np.zeros((0, 3)), np.zeros(0)))
    features = size_features([t for t, _ in check], good, bad)
    return QualityModel(good, bad, fit_logistic(features, np.array([float(y) for _, y in check])))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """`docs` with the probability, 0 to 1, that each whole text is good.

    An existing column of that name is replaced, repeated rows are kept, and an empty table gives an
    empty one. Null and empty texts get the score of a text that
    neither dictionary helps. Without usable labels every score is 0.5.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        return pd.Series(m.calibration.predict(size_features(list(texts), m.good, m.bad)))

    return docs.withColumn(column, score(F.col("text")))
