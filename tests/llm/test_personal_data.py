"""Personal data: fixed forms against plain patterns, labels learned from known entities."""

import random
import re

from starmart.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (14 <= len(digits) <= 19 and pd.passes_luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_fixed_forms_match_the_plain_patterns():
    rng = random.Random(1)  # made-up numbers and addresses
    parts = ["a", "b.c", "@", "@x.y", ".", "_", "1", "25", "300", "+1", " ", "-", "(", "4111111111111111", "555-1234", "é", "%"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pd.fixed_forms(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    assert pd.fixed_forms("1" * 100_000 + "@" * 1000 + "a" * 100_000 + "." * 1000 + "+1" * 50_000) == []


def test_numbers_with_endless_zeros():
    assert pd.fixed_forms("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]


def test_labels_spread_from_known_entities(spark):
    """Made-up people: e-mail addresses teach one label, whose values teach another."""
    rows = [(i, f"client no: u{i}@x.com; account = u{i}@x.com ok.") for i in range(4)]
    rows += [(10, "account = K77 and size: 12"), (11, None), (12, ""), (13, "size: 13"), (13, "size: 13"), (None, "size: 14")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, tuple(map(tuple, r.extra))) for r in pd.find_personal_data(docs).collect()}
    assert (10, (("labelled", 10, 13),)) in found and {(11, ()), (12, ()), (13, ()), (None, ())} <= found
    texts = {r.doc_id: r.text for r in pd.redact_documents(docs).collect()}
    assert texts[1] == "client no: [EMAIL]; account = [EMAIL] ok."
    assert texts[10] == "account = [LABELLED] and size: 12" and texts[11] is None and texts[12] == ""
    assert pd.redact_documents(docs).count() == docs.count()
    assert pd.find_personal_data(docs.limit(0)).collect() == []


def test_prose_teaches_patterns_for_identifiers_in_prose(spark):
    """Made-up people: addresses in running text teach the words around them, whatever stands further off."""
    words = ["my", "the", "her", "his", "our"]
    rows = [(i, f"Note {w} account u{i}@x.com today") for i, w in enumerate(words)]
    rows += [(10, "Also their account K-2041, opened in 2019"), (11, "in 2020 and in 2021")]
    rows += [(20 + i, f"{w} token = u{i}@x.com") for i, w in enumerate(words[:3])] + [(30, "a token = \"T9\"")]
    texts = {r.doc_id: r.text for r in pd.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[10] == "Also their account [LABELLED], opened in 2019" and texts[11] == "in 2020 and in 2021"
    assert texts[30] == "a token = \"[LABELLED]\""


def test_trust_spreads_over_any_number_of_steps(spark):
    """Made-up identifiers: each label shares its values with the next one only."""
    names = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta"]
    rows = [(f"{names[0]}: u{i}@x.com",) for i in range(4)]
    for step, (a, b) in enumerate(zip(names, names[1:])):
        rows += [(f"{name}: K{step}{i}",) for i in range(3) for name in (a, b)]
    rows += [("eta: Z99",), ("theta: Z98",)]
    texts = {r.text for r in pd.redact_documents(spark.createDataFrame(rows, "text string")).collect()}
    assert texts == {"alpha: [EMAIL]", "theta: Z98", *(f"{n}: [LABELLED]" for n in names)}


def test_long_values_are_removed_whole(spark):
    """Made-up tokens, equal but for their last character."""
    rows = [(f"token: u{i}@x.com",) for i in range(4)] + [(f"token: {'a1.b-' * 200}{i} end",) for i in range(2)]
    texts = {r.text for r in pd.redact_documents(spark.createDataFrame(rows, "text string")).collect()}
    assert texts == {"token: [EMAIL]", "token: [LABELLED] end"}


def test_values_take_linear_time_and_equal_ones_have_equal_hashes():
    assert len(pd.labelled_values("a:" * 100_000 + "b1", [])) == 100_000
    inner, outer = pd.labelled_values("x:y:b=7", []), pd.labelled_values("z: b=7", [])
    assert {v[1] for v in outer} <= {v[1] for v in inner}
