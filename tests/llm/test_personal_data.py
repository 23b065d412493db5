"""Personal data spans.  All names, numbers and addresses in these texts are made up for the test."""

import random
import re

import pytest

from pricelake.llm import personal_data, spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_patterns_equal_plain_search():
    rng = random.Random(6)
    parts = ["a.b", "@", "x-y.org", ".", "1", "12", "255", "0", "4111 1111 1111 1111", "-", " ", "+", "(30)", "é", "\n", "4"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        plain = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert personal_data.pattern_spans(text) == spans.in_order(plain, personal_data.KINDS), repr(text)


@pytest.mark.parametrize("text", ["1" * 200_000, "@" * 100_000, "a@" * 50_000, "1." * 60_000, "+1 " * 50_000, "x" * 200_000, "0" * 9_000 + "1.2.3.4", "+1" + " " * 99_999])
def test_long_texts_take_linear_time(text):
    personal_data.personal_spans([text], None)
    personal_data.Graph().add(text)


def document(rng):
    """Prose with a phone number, often repeated, and plain numbers that are none."""
    words = rng.choices(["the", "order", "of", "item", "came", "from", "here"], k=60)
    number = f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    words[10] = f"+1 ({rng.randint(200, 999)}) {number}"
    words[50] = rng.choice(["again", words[10]])
    words[20] = str(rng.randint(1, 99))
    words[30], words[40] = f"v{rng.randint(1, 9)}.{rng.randint(0, 9)}", f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}-x{rng.randint(1000, 9999)}"
    return " ".join(words), number


def test_field_finds_repeated_fragments_in_held_out_texts():
    rng = random.Random(8)
    field = personal_data.fit_field(*personal_data.labelled_graph([document(rng)[0] for _ in range(300)]))
    hits = wrong = 0
    for _ in range(100):
        text, number = document(rng)
        again = f"{text} call {number} now, in 12 days"
        added = [again[a:b] for k, a, b in personal_data.personal_spans([again], field)[0] if k == "number"]
        hits += number in added
        wrong += len(set(added) - {number})
    assert hits >= 95 and wrong <= 5


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.org or 10.0.0.1!", "s"), (2, None, None), (3, "", "x"), (4, "nothing here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = personal_data.mask_personal_data(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "mail <EMAIL> or <IP>!", 2: None, 3: "", 4: "nothing here"}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_rare_matches_reach_the_sample(spark):
    rows = [(i, f"order {i} of item {i + 7}") for i in range(300)] + [(300, "mail a@b.org"), (None, "mail c@d.org"), (301, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in personal_data.with_matches(docs.where("doc_id is not null")).collect()] == [300]
    assert personal_data.learn_field(docs, sample_docs=4) is not None
    assert personal_data.learn_field(docs.where("doc_id < 300"), sample_docs=4) is None
