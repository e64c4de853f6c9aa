"""Quality measurements against plain Python, and decisions on made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter

from seatshare.llm.quality import apply_rules, measure

SCHEMA = "doc_id bigint, text string, lang string, source string, word string, n_words string"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measurements_match_python(spark):
    rng = random.Random(6)
    parts = ["a", "b", "c", "é", "🙂#", "<p>", "\n", "\n", "\x0b", "\x1c", " ", "*$%&|"]
    texts = [" ".join(rng.choices(parts, k=rng.choice([0, 1, 2, 3, 8, 40, 300]))) for _ in range(200)]
    texts += [None, "", "\n\n", "a a a a", "same\nsame\nsame", "x " * 3000]
    rows = [(i, t, rng.choice(["en", None]), "s", "clash", "clash") for i, t in enumerate(texts)]
    got = measure(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(7)

    def text(extra):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + extra for _ in range(80))

    # Markup is usual in one source and not in the other.
    rows = [(i, text("*" if i % 2 else ""), None, f"s{i % 2}", "", "") for i in range(600)]
    odd = [(1000, text("*"), None, "s0", "", ""), (1001, None, None, "s0", "", ""), (1002, text(""), "xx", None, "", "")]
    kept = {r.doc_id: r.kept for r in apply_rules(measure(spark.createDataFrame(rows + odd, SCHEMA)).cache()).collect()}
    assert all(kept[i] for i in range(600))
    assert (kept[1000], kept[1001], kept[1002]) == (False, False, True)


def test_empty_table(spark):
    assert apply_rules(measure(spark.createDataFrame([], SCHEMA))).collect() == []
