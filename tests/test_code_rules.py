"""Guards on the library source: no driver-side data paths, no local checkpoints, no cross joins."""

import pathlib
import re

LIB = pathlib.Path(__file__).resolve().parent.parent / "cadence"


def _sources():
    for path in sorted(LIB.rglob("*.py")):
        if path.relative_to(LIB).parts[0] == "llm":  # text models run in Python and have tests of their own
            continue
        yield path.relative_to(LIB).as_posix(), path.read_text()


def test_no_local_checkpoint_cross_join_or_pandas_collect():
    for name, text in _sources():
        assert "localCheckpoint" not in text, name
        assert "crossJoin" not in text and '"cross"' not in text, name
        assert "toPandas" not in text, name
        assert not re.search(r"\budf\(|pandas_udf|applyInPandas|mapInPandas", text), name
