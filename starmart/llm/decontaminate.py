"""Finding benchmark items in documents, small edits included.

An item may occur with up to ``ERROR_RATE`` of its characters edited, or
``LEAST_ERRORS`` of them if that is more. Short items may have fewer, the shortest
none. Cut into one piece more than it may have errors, an item must keep at least one
piece unchanged. One automaton finds all pieces of all items in a text; around each hit,
bit-parallel dynamic programming gives the edit distance of the whole item.

Only misspelt, joined or split words count as edits: with another number, or another word
in the place of one, a question is a different one. What stands in the text is another
word, and no misspelling, if it differs in too many letters or is a word of any item. An
item of a single word is found only where it is the whole text.

Texts and items are compared in lower case, with each run of other characters
than letters and digits read as one space. Short items with many such
characters, as formulas have, are compared with them. Every document is read once,
without a shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

ERROR_RATE = 0.05
# Edits that an item of ``SHORT_ITEM`` characters or more may have in any case: about one changed word.
LEAST_ERRORS = 6
# Below so many compared characters, the edits shrink with the length, down to none.
SHORT_ITEM = 40
# Items that a worker searches for at once; more take further passes over each text.
ITEMS_AT_ONCE = 20_000
MATCHES = "array<struct<item_id: long, distance: int>>"
# A word may have one misspelt letter for each so many letters, and two at most.
SURE_LETTERS = 5
_DIGIT = re.compile(r"[0-9]")
_OTHER = re.compile(r"[\W_]+")
_SIGN = re.compile(r"([^\w\s]|_)")
_FINDERS: dict[str, "ItemFinder"] = {}
_KEPT_FINDERS = 4


def compared(text: str | None) -> str:
    return _OTHER.sub(" ", (text or "").lower()).strip()


def compared_with_signs(text: str | None) -> str:
    """The text in lower case, with one space between words and signs."""
    return " ".join(_SIGN.sub(r" \1 ", (text or "").lower()).split())


def error_budget(size: int) -> int:
    """Edits that an item of so many characters may have; its pieces never get shorter than those of ``SHORT_ITEM``."""
    if size >= SHORT_ITEM:
        return max(LEAST_ERRORS, int(size * ERROR_RATE))
    return max(0, size * (LEAST_ERRORS + 1) // SHORT_ITEM - 1)


def misspelling(word: str, found: str) -> int | None:
    """Edits that turn ``word`` into ``found``; None for short words, for numbers and for too many edits."""
    most = min(2, len(word) // SURE_LETTERS)
    if abs(len(word) - len(found)) > most or not most or _DIGIT.search(word + found):
        return None
    row = list(range(len(found) + 1))
    for i, char in enumerate(word, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(found, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (char != other))
    return row[-1] if row[-1] <= most else None


def word_edits(item: list[str], found: list[str], known: frozenset[str]) -> float:
    """Least edits that turn the item's words into consecutive ones of ``found``; infinite if other words are needed.

    Two words written as one, or one as two, are one edit.
    """
    none = float("inf")
    before, now = [none] * (len(found) + 1), [0.0] * (len(found) + 1)
    for i, word in enumerate(item):
        after = [none] * (len(found) + 1)
        for j, other in enumerate(found, 1):
            if now[j - 1] < none:
                if word == other:
                    after[j] = now[j - 1]
                elif other not in known and (edits := misspelling(word, other)):
                    after[j] = now[j - 1] + edits
            if i and before[j - 1] + 1 < after[j] and item[i - 1] + word == other:
                after[j] = before[j - 1] + 1
            if j > 1 and now[j - 2] + 1 < after[j] and word == found[j - 2] + other:
                after[j] = now[j - 2] + 1
        before, now = now, after
    return min(now)


@dataclass(frozen=True)
class Item:
    """An item's compared text and words, its error budget, and for each character the places that hold it."""

    key: int
    text: str
    words: list[str]
    budget: int
    places: dict[str, int]


def edit_distance(item: Item, window: str) -> int:
    """Lowest number of edits between the item and any part of ``window``.

    Bit i of the words tells how the distance changes from the item's first i
    characters to its first i + 1, for parts that end at the current character.
    """
    size = len(item.text)
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, now, best = every, 0, size, size
    for char in window:
        same = item.places.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (every & ~(level | up)), up & level
        now += bool(rises & last) - bool(falls & last)
        best = min(best, now)
        rises, falls = rises << 1 & every, falls << 1 & every
        diagonal = same | down
        up, down = falls | (every & ~(diagonal | rises)), rises & diagonal
    return best


class ItemFinder:
    """Searches texts for a set of (id, text) items."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        pieces: dict[Callable[[str | None], str], dict[str, list[tuple[int, int]]]] = {}
        self.items: list[Item] = []
        self.single: dict[str, list[int]] = {}
        for key, raw in items:
            form, text = compared, compared(raw)
            if len(text) < SHORT_ITEM:
                if 3 * len(text.replace(" ", "")) <= 2 * len("".join((raw or "").split())):
                    form, text = compared_with_signs, compared_with_signs(raw)
            if not text:
                continue
            budget, words = error_budget(len(text)), text.split(" ")
            if len(words) == 1:
                self.single.setdefault(text, []).append(key)
                continue
            if len(text) < SHORT_ITEM:
                text = f" {text} "
            places: dict[str, int] = {}
            for i, char in enumerate(text):
                places[char] = places.get(char, 0) | 1 << i
            edges = [round(i * len(text) / (budget + 1)) for i in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces.setdefault(form, {}).setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append(Item(key, text, words, budget, places))
        self.known = frozenset(w for item in self.items for w in item.words)
        self.searches = []
        for form, found in pieces.items():
            automaton = ahocorasick.Automaton()
            for piece, where in found.items():
                automaton.add_word(piece, where)
            automaton.make_automaton()
            self.searches.append((form, automaton))

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, distance) of each item in the text, by item id."""
        found: dict[int, int] = {}
        forms = {form: form(text) for form, _ in self.searches} if text else {}
        for form, automaton in self.searches if text else ():
            self._find(f" {forms[form]} ", automaton, found)
        out = [(self.items[n].key, d) for n, d in found.items()]
        if self.single and text:
            word = forms.get(compared) or compared(text) or compared_with_signs(text)
            out += [(key, 0) for key in self.single.get(word, ())]
        return sorted(out)

    def _find(self, text: str, pieces, found: dict[int, int]) -> None:
        """Add the items that have their ``pieces`` in the text to ``found``, by place, with their distances."""
        checked: set[tuple[int, int]] = set()
        for last, where in pieces.iter(text):
            for n, end in where:
                item = self.items[n]
                start = last + 1 - end  # where the item starts if nothing before the piece is edited
                if found.get(n) == 0 or (n, start) in checked:
                    continue
                checked.add((n, start))
                begin, end = max(0, start - item.budget), start + len(item.text) + item.budget
                if f" {' '.join(item.words)} " in text[max(0, begin - 1):end + 1]:
                    found[n] = 0
                elif edit_distance(item, text[begin:end]) <= item.budget:
                    # Whole words, as half a word may look like another one.
                    begin, end = text.rfind(" ", 0, begin + 1) + 1, text.find(" ", end - 1)
                    distance = word_edits(item.words, text[begin:None if end < 0 else end].split(), self.known)
                    if distance <= item.budget:
                        found[n] = min(int(distance), found.get(n, item.budget))


def finder_of(name: str, shared: Broadcast) -> ItemFinder:
    """The worker's finder for a shared list of items, kept between tasks under a name of its own."""
    if name not in _FINDERS:
        if len(_FINDERS) >= _KEPT_FINDERS:
            _FINDERS.clear()
        _FINDERS[name] = ItemFinder(shared.value)
    return _FINDERS[name]


def items_in(text: Column, items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Column:
    """Array of the ``items`` that each text holds, with their edit distances.

    NULL and empty texts hold none. NULL and blank items are never found; a
    repeated item is reported as often as it is given.
    """
    spark = items.sparkSession
    rows = items.select(F.col(f"`{id_column}`").cast("long").alias("key"), F.col(f"`{text_column}`").alias("text"))
    passes = 1 + rows.count() // ITEMS_AT_ONCE

    def search(part: int) -> Column:
        mine = rows.filter(F.pmod(F.xxhash64("key", "text"), F.lit(passes)) == part)
        shared = spark.sparkContext.broadcast([(r["key"], r["text"]) for r in mine.collect()])
        name = uuid.uuid4().hex

        @F.arrow_udf(MATCHES)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = finder_of(name, shared)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
            for texts in batches:
                yield pa.array([[{"item_id": k, "distance": d} for k, d in finder.find(t.as_py())]
                                for t in texts], kind)

        return find(text)

    return F.concat(*map(search, range(passes)))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each item of ``benchmark`` in each document that holds it."""
    found = items_in(F.col("text"), read_table(spark, folder, "benchmark"))
    return (read_table(spark, folder, "documents").select("doc_id", F.explode(found).alias("m"))
            .select("doc_id", "m.item_id", "m.distance"))
