"""Benchmark items in texts: edit distances by brute force, edited items found."""

import random

from pyspark.sql import functions as F

from starmart.llm import decontaminate


def brute_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (40, 80))
        places = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in item}
        assert decontaminate.edit_distance(decontaminate.Item(0, item, [], 0, places), text) == brute_distance(item, text)


def test_finds_edited_items_and_leaves_others(spark, monkeypatch):
    item = "Which of the seven moons of the planet was seen first by a woman, and in which year?"
    rows = [(1, f"Before. {item} After."), (2, f"x {item.upper().replace(',', ' -')} y"),
            (3, item.replace("seven", "eight")), (4, item[:40] + " quite another end of this long sentence here."),
            (5, None), (6, ""), (None, item), (7, "the moons " * 30_000), (8, item.replace("seven", "sevven").replace("was seen", "wasseen")),
            (8, item.replace("first by", "")), (1, f"Before. {item} After.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    for at_once in (20_000, 1):  # one pass, and several
        monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
        found = decontaminate.items_in(F.col("text"), items)
        got = sorted((r.doc_id or 0, [tuple(m) for m in r.m]) for r in docs.select("doc_id", found.alias("m")).collect())
        assert got == [(0, [(9, 0)]), (1, [(9, 0)]), (1, [(9, 0)]), (2, [(9, 0)]), (3, []), (4, []), (5, []), (6, []), (7, []),
                       (8, []), (8, [(9, 2)])]
    assert docs.limit(0).select(decontaminate.items_in(F.col("text"), items)).collect() == []
    assert all(r.m == [] for r in docs.select(decontaminate.items_in(F.col("text"), items.limit(0)).alias("m")).collect())


def test_short_items_and_formulas():
    items = [(1, "Who was Ada?"), (2, "ox"), (3, "3 + 4 = ?"), (4, "∀ → ∃"), (5, " "), (6, None),
             (7, "Name the largest moon of Saturn."), (8, "a+b")]
    finder = decontaminate.ItemFinder(items)
    cases = {"So: who was ADA": [(1, 0)], "An ox.": [], "Ox!": [(2, 0)], "A box, oxen": [], "(3+4=?)": [(3, 0)], "3, 4": [],
             "13+4=?": [], "a, b": [], "(a + b)": [(8, 0)], "x ∀→∃.": [(4, 0)], "name the largst moon of saturn": [(7, 1)],
             "name the oldest town of saturn": [], "": [], "?": []}
    assert {text: finder.find(text) for text in cases} == cases


def test_other_words_and_numbers_are_other_questions():
    """Made-up questions in pairs: the first is an item, the second is not."""
    pairs = [("What is the capital of Spain?", "What is the capital of Japan?"),
             ("What is 12 times 15?", "What is 13 times 17?"), ("yes", "Oh yes, that is right."),
             ("How far is the planet Saturn from the sun in summer?", "How far is the planet Jupiter from the sun in summer?"),
             ("Was it a million people or a billion people who came?", "Was it a billion people or a million people who came?"),
             ("In which year was the treaty signed, 1815 or later?", "In which year was the treaty signed, 1816 or later?")]
    finder = decontaminate.ItemFinder([(i, item) for i, (item, _) in enumerate(pairs)])
    assert [finder.find(item) for item, _ in pairs] == [[(i, 0)] for i in range(len(pairs))]
    assert [finder.find(other) for _, other in pairs] == [[]] * len(pairs)


def brute_word_edits(item, found, known):
    """Least edits over every way to match the words from every start, or None."""
    def ways(i, j):
        if i == len(item):
            yield 0
            return
        for m, n in ((1, 1), (2, 1), (1, 2)):
            if i + m <= len(item) and j + n <= len(found):
                a, b = "".join(item[i:i + m]), "".join(found[j:j + n])
                cost = (m + n - 2) if a == b else None
                if cost is None and m == n and b not in known and a.isalpha() and b.isalpha():
                    edits = max(brute_distance(a, b), brute_distance(b, a), abs(len(a) - len(b)))
                    cost = edits if edits <= min(2, len(a) // 5) else None
                if cost is not None:
                    yield from (cost + rest for rest in ways(i + m, j + n))

    return min((cost for j in range(len(found)) for cost in ways(0, j)), default=None)


def test_search_equals_a_look_at_every_place():
    rng = random.Random(6)
    words = ["moon", "planets", "brighter", "yearly", "1815", "the", "a", "telescopes", "seen"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(2, 12)))) for i in range(60)]
    finder, found = decontaminate.ItemFinder(items), 0
    for _ in range(300):
        text = " ".join(item for _, item in rng.choices(items, k=3))
        for _ in range(rng.randint(0, 4)):  # a letter changed, doubled or lost, or a space
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", text[at] * 2, "x", " "]) + text[at + 1:]
        want = []
        for item in finder.items:
            edits = brute_word_edits(item.words, text.split(), finder.known)
            if edits is not None and edits <= item.budget:
                want.append((item.key, edits))
        got = finder.find(text)
        assert [k for k, _ in got] == [k for k, _ in want]
        assert all(a >= b for (_, a), (_, b) in zip(got, want))
        found += len(got)
    assert found > 900


def test_error_budget_grows_with_the_length():
    budgets = [decontaminate.error_budget(n) for n in range(1, 400)]
    assert budgets == sorted(budgets) and budgets[0] == 0 and budgets[38:40] == [5, 6] and budgets[-1] > 6
