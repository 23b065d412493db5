"""Secret spans.  All credentials in these texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from pricelake.llm import secrets, spans


def found(text):
    return [(kind, text[a:b]) for kind, a, b in secrets.secret_spans([text])[0]]


def test_fixed_kinds():
    key = "0123456789abcdef" * 2
    assert found(f'token = "{key}" x') == [("assign", f'token = "{key}'), ("hex", key)]
    assert found("API_KEY:abc12") == [] and found("apikey=abc123 PASSWD='q1w2e3'") == [
        ("assign", "apikey=abc123"), ("assign", "PASSWD='q1w2e3")]
    assert found("xAKIA" + "A1" * 8) == [("access", "AKIA" + "A1" * 8)] and found("AKIA" + "A" * 15) == []
    assert found("to\u212aen = abcdef") == []  # the Kelvin sign is no k
    assert found("") == []


def test_fixed_kinds_equal_plain_patterns():
    patterns = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    fits = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    rng = random.Random(4)
    parts = ["token", "Secret", "api_key", '"', " ", ":", "=", "AKIA", "A0B1C2D3", "0a1b2c3d", "feed", "é", "zz", "\n", "passwd"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        plain = [(k, m.start(), m.end()) for k, p in patterns.items()
                 for m in re.finditer(p, text, re.ASCII | re.IGNORECASE if k == "assign" else 0) if fits[k](m)]
        assert [s for s in secrets.secret_spans([text])[0] if s[0] != "guess"] == spans.in_order(plain, secrets.KINDS)


def test_guess_cost_orders_values():
    known = {"password": 2.0, "dragon": 2.0}
    weak = ["password123", "qwertyuiop", "aaaaaaaaaaaa", "dragon2019-05-04", "abcabcabcabc"]
    strong = ["x7#Kp!v2Qz", "gT9$wLr4&b"]
    assert max(secrets.guess_cost(v, known) for v in weak) < 9 < min(secrets.guess_cost(v, known) for v in strong)


def test_hard_values_in_context():
    assert found("my pwd is x7#Kp!v2Qz today") == [("guess", "x7#Kp!v2Qz")]
    assert found("the login: dragon123 and the pin = 123456") == []
    assert found("value x7#Kp!v2Qz without any context") == []
    assert [k for k, _ in found("pwd=" + "x7#Kp!v2Qz" * 9_000)] == ["guess"]


def test_values_do_not_make_each_other_known():
    first, second = ("guess", "qzkvhwxjrm"), ("guess", "tbnwpykcvd")
    assert found("auth: qzkvhwxjrm\nlogin: tbnwpykcvd") == [first, second]
    assert found("auth: qzkvhwxjrm\nlogin: qzkvhwxjrm\npin: tbnwpykcvd") == [first, first, second]
    assert found("mytoken=qzkvhwxjrm\nlogin: qzkvhwxjrm") == [("assign", "token=qzkvhwxjrm"), first]
    assert found("the marketplace accounts: login: marketplace, auth: accounts") == []


def test_columns(spark):
    docs = spark.createDataFrame([(1, "a passwd=abcdef1", "s"), (2, None, None)], "doc_id long, text string, spans string")
    rows = secrets.find_secrets(docs).select("doc_id", spans.as_text(F.col("spans")).alias("s")).orderBy("doc_id").collect()
    assert [r.s for r in rows] == ["assign:2:16", ""]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_everyday_words_of_the_corpus_are_no_secrets(spark):
    plain = ["The secret is patience", "auth is mandatory here", "Your login is successful"]
    prose = ["patience pays", "a mandatory, successful test of patience"] * 2 + ["successful and mandatory"]
    planted = ["the secret is qzkvhwxjrm", "the login is qzkvhwxjrm"]  # two documents share it, both as a value
    texts = plain + prose + planted
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secrets.find_secrets(docs).collect()
    assert {texts[r.doc_id]: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows if r.spans} == {
        text: ["qzkvhwxjrm"] for text in planted}
    known = secrets.dictionary(docs, most=1)
    assert known["patience"] == 0 and "successful" not in known and "qzkvhwxjrm" not in known


def test_guess_cost_equals_cheapest_of_all_segmentations():
    known = {"dragon": 1.0, "rag": 0.5, "on1": 0.2}

    def piece(text):
        """Cost of a text as one piece, stated by its form."""
        costs = [secrets.character_cost(text)] if len(text) == 1 else []
        if text.lower() in known:
            costs.append(known[text.lower()] + 0.3 * (text != text.lower()))
        if len(text) >= 3 and all(pair in secrets.NEIGHBOURS for pair in zip(text.lower(), text.lower()[1:])):
            costs.append(secrets.log10(50 * len(text)))
        for size in (1, 2, 3, 4):
            if len(text) >= max(3, 2 * size) and all(a == b for a, b in zip(text, text[size:])):
                costs.append(sum(map(secrets.character_cost, text[:size])) + secrets.log10(len(text)))
        if (date := secrets.DATE.match(text)) and date.end() == len(text):
            costs.append(secrets.log10(36600))
        return min(costs, default=float("inf"))

    def cheapest(text):
        return min((piece(text[:k]) + cheapest(text[k:]) for k in range(1, len(text) + 1)), default=0.0)

    rng = random.Random(9)
    for _ in range(300):
        value = "".join(rng.choices(["dragon", "Rag", "on1", "a", "b", "12", "qwe", "abab", "x", "2019"], k=rng.randint(1, 5)))[:11]
        assert secrets.guess_cost(value, known) >= cheapest(value) - 1e-9
        if len(set(value)) > 1 and not re.search("qwe|12|ab|(.)\\1|19|20", value.lower()):
            assert abs(secrets.guess_cost(value, known) - cheapest(value)) < 1e-9
