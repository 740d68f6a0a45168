"""Property tests: Spark jobs against plain-Python versions of the same rules on random lines."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import lines_df
from furrow.operators import text as ops

# Characters chosen to hit every separator rule, Unicode spaces that never
# separate, punctuation, accents and a character beyond U+FFFF.
ALPHABET = [" ", "\t", "\x0b", "\f", "\r", "\n", "\xa0", "　", "a", "B", ",", "é", "\U0001F600"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)

WS = " \t\n\x0b\f\r"


def py_tokens(line: str, mode: str) -> list[str]:
    """The tokenizer rules written out in plain Python."""
    if mode == "blank":
        return [t for t in re.split("[ \t]+", line) if t]
    seps = WS if mode == "whitespace" else " "
    if line == "":
        return [""]
    trimmed = line.rstrip(seps)
    if trimmed == "":
        return []
    return re.split("[ \t\n\x0b\f\r]+", trimmed) if mode == "whitespace" else trimmed.split(" ")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=LINES)
def test_tokenizers_match_plain_python(spark, rows):
    df = lines_df(spark, rows)
    for mode in ("whitespace", "space", "blank"):
        got = {}
        for r in ops.line_tokens(df, mode).collect():
            got.setdefault(r.line_no, []).append((r.pos, r.token))
        for i, line in enumerate(rows, start=1):
            assert [t for _, t in sorted(got.get(i, []))] == py_tokens(line, mode), (mode, line)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=LINES, threshold=st.integers(min_value=0, max_value=3))
def test_counts_match_plain_python(spark, rows, threshold):
    df = lines_df(spark, rows)
    words = Counter(t for line in rows for t in py_tokens(line, "whitespace"))
    assert dict((r.word, r.n) for r in ops.word_count(df).collect()) == dict(words)
    assert ops.distinct_word_count(df).first().n_unique == len(words)
    spaced = Counter(t for line in rows for t in py_tokens(line, "space"))
    letters = Counter()
    for w, n in spaced.items():
        if n > threshold:
            for ch in w:
                letters[ch] += n
    assert dict((r.letter, r.n) for r in ops.letter_frequency(df, threshold).collect()) == dict(letters)


FIELD = st.text(alphabet=["a", "Z", " ", ",", '"', "é", "|", "\t"], max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=40))
def test_quoted_csv_round_trip(spark, rows):
    import csv
    import io

    from furrow.sources.delimited import parse_quoted_csv

    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    cols = [("a", "string"), ("b", "string"), ("c", "string")]
    got = [tuple(r)[2:] for r in parse_quoted_csv(lines_df(spark, lines), cols).orderBy("line_no").collect()]
    assert got == [tuple(r) for r in rows]
