"""Personal data, licences, quality rules and toxicity on small texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from offerlake.llm import licenses, personal_data, quality, toxicity

# All personal data below is made up for the test.
PRIVATE = [
    "Mail a.b+c@mail.example.com_x@y.org, x@y or 999.1.2.3.4 and 10.0.0.255.",
    "Card 4417 1234 5678 9113 or 4417 1234 5678 9112, +1 (017) 555-7713 +12 34",
    "IBAN GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33",
    'é日 token = "1eb9c654e721b4f812088970e66a6345cee33dd6" 078-05-1120 SSN: 078-05-1120',
    "12345678901234567890 4417123456789113 +1234567890123456", "a@b.c " * 600, None, "",
]


def _base_spans(text):
    def luhn(digits):
        values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    ]
    found = [(m.start(), n, m.end(), kind) for n, (kind, p, ok) in enumerate(patterns) for m in re.finditer(p, text or "") if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_personal_data(texts):
    rows = list(enumerate(PRIVATE))
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in personal_data.find_personal_data(texts(*rows)).collect()}
    for i, text in rows:
        assert [s for s in found[i] if s[2] in personal_data.BASE_KINDS] == _base_spans(text)
    assert [k for _, _, k in found[2]] == ["iban"]
    assert [k for _, _, k in found[3]] == ["secret", "ssn"]
    assert personal_data.find_personal_data(texts()).count() == 0


def test_account_numbers_end_before_the_next_word(texts):
    # Made-up use of the specimen numbers that the countries publish.
    rows = list(enumerate(["ES91 2100 0418 4502 0005 1332 BIC X", "BE68 5390 0754 7034 EUR", "SE4550000000058398257466 SE45 5000 0000 0583 9825 7466 SWIFT", "NO93 8601 1117 947 NOK"]))
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in personal_data.find_personal_data(texts(*rows)).collect()}
    assert found == {0: [(0, 29)], 1: [(0, 19)], 2: [(0, 24), (25, 54)], 3: [(0, 18)]}


def test_context_words_count_for_a_whole_list(texts):
    # Made-up numbers and keys.
    key = "1eb9c654e721b4f812088970e66a6345"
    rows = list(enumerate(["SSN: 078-05-1120, 219-09-9999", f"tokens: {key}, {key}\n{key}", f"SSN 078-05-1120 {'then ' * 9} 219-09-9999", "078-05-1120, SSN 219-09-9999"]))
    found = {r.doc_id: [s.start for s in r.spans if s.kind in ("ssn", "secret")] for r in personal_data.find_personal_data(texts(*rows)).collect()}
    assert found == {0: [5, 18], 1: [8, 42, 75], 2: [4], 3: [17]}


def test_licenses(spark, texts):
    mit = "The MIT Licence (MIT)\n\nCopyright (c) 2020 Someone\n\n" + licenses.KNOWN[0][1].split("\n", 1)[1].replace(" ", "\n").upper()
    rows = [(1, mit), (2, "Text.\nreleased under the mit licence\nMore."), (3, None), (4, "a license"), (4, "a license")]
    known = spark.createDataFrame(licenses.KNOWN, "license string, text string")
    found = sorted((r.doc_id, r.line, r.license or "") for r in licenses.find_licenses(texts(*rows), known).collect())
    assert found == [(1, 0, "MIT"), (2, 0, ""), (2, 2, "MIT"), (3, 0, ""), (4, 0, ""), (4, 0, "")]


def test_full_licenses_with_and_without_title(spark, texts):
    known = spark.createDataFrame(licenses.KNOWN, "license string, text string")
    full = dict(reversed(licenses.full_texts()))
    assert full.keys() >= {"MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"}
    mit = full["MIT"].strip().split("\n", 1)[1]
    bsd = full["BSD-3-Clause"].replace("name of the copyright holder", "name of Example Works, Inc.")
    gpl = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.\n" + next(t for n, t in licenses.full_texts() if n == "GPL-3.0")
    rows = [("MIT", mit), ("MIT", "The MIT License\n" + mit), ("BSD-3-Clause", "Copyright 2020 Example Works\n" + bsd), ("GPL-3.0", gpl), *full.items()]
    found = licenses.find_licenses(texts(*[(i, t) for i, (_, t) in enumerate(rows)]), known).where("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_own_known_texts_need_no_certain_word(spark, texts):
    known = spark.createDataFrame([("Own", "Use it as you like."), ("None", "(c) 2020"), ("None", "")], "license string, text string")
    rows = [(1, "use it as you like"), (2, "A text.\n\nUse it as you like!"), (3, ""), (4, "***")]
    found = sorted((r.doc_id, r.line, r.license or "") for r in licenses.find_licenses(texts(*rows), known).collect())
    assert found == [(1, 0, "Own"), (2, 0, ""), (2, 3, "Own"), (3, 0, ""), (4, 0, "")]


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_verdicts(texts):
    rng = random.Random(1)
    rows = [" ".join(rng.choices(["a", "bb", "é", "#x", "\n", "\t", "c\n"], k=rng.randrange(80))) for _ in range(100)]
    prose = " ".join(f"word{i}" for i in range(60))
    rows = list(enumerate([*rows, None, "", " ", "a a a a", prose, prose, prose.upper(), "x " * 30_000]))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in quality.with_measures(texts(*rows)).collect()} == {i: _measures(t) for i, t in rows}
    kept = quality.keep_good(texts(*rows))
    assert [r.text for r in kept.collect()] == [prose, prose]
    assert quality.keep_good(texts()).count() == 0


def test_toxicity_learns_words_and_folds_look_alikes(spark):
    # Made-up insult: "blorgish".
    rng = random.Random(2)
    plain = [" ".join(rng.choice(["stone", "river", "cloud", "garden", "window"]) + str(rng.randrange(10**6)) for _ in range(30)) for _ in range(200)]
    labelled = spark.createDataFrame([(t + (" you blorgish thing" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(plain)], "text string, toxic int")
    scorer = toxicity.learn(labelled)
    rows = [(1, "what a BL0RG1SH day"), (2, "what a nice day"), (3, None), (4, "blоrgish")]  # the last with a Cyrillic o
    scores = {r.doc_id: r.score for r in scorer.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[1] > 0.5 and scores[4] > 0.5 and scores[2] < 0.5 and scores[3] < 0.5
    assert toxicity.learn(labelled.where("toxic = 0")).score(labelled.limit(1)).first().score < 0.5


def test_short_insults_are_learned_as_whole_words(spark):
    # Made-up insult: "zug".
    rows = [(f"stone river cloud{i} garden window{i * 7} zugar" + (" you zug" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    match = lexicon.matcher()
    assert "zug" in lexicon.weights
    assert match("a ZUG!")[0] > 0 and match("a zug")[0] > 0 and match("zugar zugs")[0] == 0


def _matched(lexicon, text):
    """Sum of weights, with every word start tried in turn."""
    folded, total, phrases = toxicity.fold(text), 0, set()
    starts = [i for i, c in enumerate(folded) if not (i and folded[i - 1].isalpha())]
    for i in starts:
        for phrase in lexicon.harmless:
            if folded.startswith(phrase, i) and not folded[i + len(phrase) : i + len(phrase) + 1].isalpha():
                phrases.update(range(i, i + len(phrase)))
    for i in starts:
        found = [w for e, w in lexicon.weights.items() if folded.startswith(e, i) and (len(e) > 3 or not folded[i + len(e) : i + len(e) + 1].isalpha())]
        total += max(found, default=0) if i not in phrases else 0
    return total


def test_matcher_equals_trying_every_place():
    lexicon = toxicity.Lexicon({"clown": 2.0, "clowni": 3.0, "zug": 1.0, "fish": 0.5}, ("clown fish", "fish clown", "a clown"))
    rng = random.Random(4)
    parts = ["clown", "Clowning", "f1sh", "fishy", "zug", "zugs", " ", " ", " ", ", ", "a", "ünclown", "\n"]
    match = lexicon.matcher()
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=12))
        assert match(text)[0] == _matched(lexicon, text), text


def test_long_texts_take_time_in_proportion():
    text = "trash can " * 300_000 + "trash"  # with a square in it, this would take hours
    assert toxicity.Lexicon({"trash": 2.0}, ("trash can",)).matcher()(text)[0] == 2.0


def test_harmless_phrases_are_learned(spark):
    # Made-up insult: "blorgish", harmless before "fish".
    rows = [(f"stone river{i} " + ("you blorgish thing" if i % 4 == 0 else "the blorgish fish" if i % 20 == 1 else "garden"), int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    assert "blorgish fish" in toxicity.learn_lexicon(labelled).harmless
    assert toxicity.learn(labelled) == toxicity.learn(labelled.repartition(5))


def test_rules_are_ordered_by_rejections_per_second(texts):
    slow = {"slow": lambda t, w: quality.repeated_words(w) < 0, "quick": lambda t, w: F.length(t) > 5, "idle": lambda t, w: F.length(t) < 0}
    docs = texts(*[(i, f"word{i} " * 400) for i in range(300)], (300, "x" * 10**6))
    assert quality.ordered(docs, slow)[0] == "quick"
