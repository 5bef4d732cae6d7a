"""Quality measures against plain Python, and limits that follow each source, on texts made up here."""

import random
import re
from collections import Counter

from tillstar.llm.quality_rules import judge_texts

DOCS = "doc_id bigint, text string, lang string, source string, words string, kind string"


def plain_measures(text) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_plain_ones(spark):
    rnd = random.Random(3)
    texts = [rnd.choice((" ", "\n", "\t ")).join(rnd.choice(["a", "b", "cé", "#x", "<b>", "日本"]) for _ in range(rnd.randint(0, 90))) for _ in range(150)]
    texts += [None, "", " \n\r\n ", "one", "a b c", "a a a a", "a b c a b c", "x\nx\nx \n\nx", "w " * 30000, " ".join(map(str, range(20000))), "\x0b𝒳\x1f y"]
    rows = [(k, text, rnd.choice(["en", None]), rnd.choice(["s", None]), "clash", "clash") for k, text in enumerate(texts)]
    rows += [rows[0], (None, "no id", "en", "s", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = [tuple(r)[:7] for r in judge_texts(docs).collect()]
    assert sorted(got, key=str) == sorted(((r[0], *plain_measures(r[1])) for r in rows), key=str)
    assert judge_texts(docs.filter("doc_id < 0")).count() == 0


def test_what_is_usual_in_one_source_is_junk_in_another(spark):
    rnd = random.Random(8)
    words = lambda share: " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) + ("#" if rnd.random() < share else "") for _ in range(80))
    rows = [(k, words(0.9), "en", "tables", "", "") for k in range(600)] + [(1000 + k, words(0.9 if k % 50 == 0 else 0), "en", "prose", "", "") for k in range(600)]
    rows += [(2000, words(0), "xx", "new", "", "")]  # a language with one document is compared with all
    kept = {r.doc_id for r in judge_texts(spark.createDataFrame(rows, DOCS)).filter("kept").collect()}
    assert {r[0] for r in rows} - kept == {1000 + k for k in range(0, 600, 50)}
