"""Feed items: text repair, keyword search, brand names, duplicates in turn, and page states."""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.functions.text import is_misread, repair_text
from pricelake.operators import identities, keywords, page_state
from pricelake.plans import jobs, shop_feeds

BYTES = {bytes([b]).decode("cp1252", "replace"): b for b in range(128, 256)} | {chr(b): b for b in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}


def misread(text):
    """The text as a reader sees it who takes its UTF-8 for Windows-1252."""
    seen = {byte: character for character, byte in BYTES.items() if character != "�"}
    return "".join(seen.get(b, chr(b)) for b in text.encode())


def plainly_repaired(text):
    out, at = "", 0
    while at < len(text):
        for size in (2, 3, 4):
            codes = [BYTES.get(c) for c in text[at:at + size]]
            try:
                restored = bytes(codes).decode() if len(codes) == size and None not in codes else ""
            except UnicodeDecodeError:
                restored = ""
            if len(restored) == 1:
                out, at = out + restored, at + size
                break
        else:
            out, at = out + text[at], at + 1
    return out


def test_misread_text_comes_back(spark):
    sound = ["Café – “fresh” 12 €", "شاي أخضر 500 جم", "naïve Ã la carte", "日本 🍵 tea", "", "plain", "tab\t  end "]
    mixed = [misread(s) for s in sound] + sound + [misread(misread("é")), misread("–")[:2] + "x", "ð" + misread("é"), "Ã" * 3 + "©",
                                                   misread("شاي") + " شاي", misread("é") * 5000 + "x" * 20000]
    df = spark.createDataFrame([(t,) for t in [*mixed, None]], "t string")
    rows = df.select(repair_text("t"), is_misread("t")).collect()
    assert [tuple(r) for r in rows] == [(plainly_repaired(t), plainly_repaired(t) != t) for t in mixed] + [(None, False)]
    assert [r[0] for r in rows[:len(sound)]] == sound


phrase = st.lists(st.sampled_from(["olive", "oil", "OIL", "زيت", "7"]), min_size=1, max_size=4).map(" ".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(phrase, min_size=1, max_size=6, unique=True), st.lists(phrase, max_size=3), st.sampled_from([" ", ", ", "-"]))
def test_longest_keyword_equals_a_search_for_each(known, texts, space):
    texts = [t.replace(" ", space) for t in texts]

    def occurs(keyword):
        form = " " + " ".join(re.findall(r"[^\W_]+", keyword.lower())) + " "
        return any(form in " " + " ".join(re.findall(r"[^\W_]+", t.lower())) + " " for t in texts)

    expected = min((k for k in known if occurs(k)), key=lambda k: (-len(k), k), default=None)
    assert keywords.KeywordTrie(known).longest(texts) == expected


def test_brands(spark):
    names = spark.createDataFrame([("Acme", None), ("Acme Pro", "Acme"), ("Acme Pro X", "Acme Pro"), ("Left", "Right"), ("Right", "Left"),
                                   ("Shop", "Shop Trading")], "name string, alias_of string")
    items = spark.createDataFrame([("ACME PRO ", "t"), ("Default Vendor", "New tea by acme pro x, 1 kg"), (None, "Right tea"), ("n/a", "other tea"),
                                   ("Unlisted", "Acme tea"), ("shop", None), (None, "")], "vendor string, title string")
    found = [r[0] for r in items.select(keywords.dictionary_brand("vendor", "title", names)).collect()]
    assert found == ["Acme", "Acme", "Left", "Other", "Unlisted", "Shop Trading", None]


def test_each_identity_works_on_what_the_last_one_left(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    rows = [(1, "s", "A", "u1", day[0]), (2, "s", "A", "u2", day[1]), (3, "s", None, "u1", day[0]), (4, "s", None, "u2", day[0]),
            (5, "s", "B", None, day[0]), (6, "s", None, None, day[0]), (7, "t", "A", "u2", day[0]), (8, "s", "B", "u9", day[0])]
    df = spark.createDataFrame(rows, "id long, site string, sku string, url string, at timestamp")
    found = identities.drop_duplicates_in_turn(df, "id", ["site"], {"sku": F.col("sku"), "url": F.col("url")}, [-F.unix_micros("at")])
    # 3 shares its address only with 1, which its own article code has removed before
    assert {r.id: (r.removed_by, r.duplicate_of) for r in found.collect()} == {
        1: ("sku", 2), 2: (None, None), 3: (None, None), 4: ("url", 2), 5: (None, None), 6: (None, None), 7: (None, None), 8: ("sku", 5)}


def test_page_states_that_refer_to_themselves():
    state = [{"items": 1}, ["Reactive", 2], [3, 9, 3], {"name": 4, "url_key": 5, "price": 6, "old_price": -1, "brand": 7, "category": 8, "related": 1},
             "Tea", "tea", 12.5, {"name": 99}, {"name": 4, "parent": 11}, {"name": 10, "url_key": 12, "price": 4, "related": 13, "category": 14},
             "Cup", {"name": 10, "parent": 8}, "cup", ["Ref", 13], {"name": 15}, " ", {"name": 10, "url_key": 5}, {"name": 15, "url_key": 12}]
    assert page_state.read_products(json.dumps(state)) == [
        ("tea", "Tea", 12.5, None, None, "Cup > Tea", 1), ("cup", "Cup", None, None, None, " ", 0)]
    assert [page_state.read_products(b) for b in (None, "", "[1, 2", '{"a": 1}', "[]", "7")] == [[]] * 6


def test_feed_job_on_odd_tables(spark, odd, tmp_path):
    found = shop_feeds.load_shop_feed(spark, odd, str(tmp_path))
    stored = spark.read.parquet(f"{odd}/shop_products.parquet")
    kept, removed = spark.read.parquet(f"{tmp_path}/listings"), spark.read.parquet(f"{tmp_path}/removed")
    assert found.count() == stored.count() == kept.count() + removed.count()
    assert {r[0] for r in removed.select("removed_by").distinct().collect()} == {"sku", "url", "title_image"}
    assert found.join(removed.select(F.col("product_id").alias("duplicate_of")), "duplicate_of").where("removed_by = 'title_image'").isEmpty()
    assert shop_feeds.page_state_products(spark, odd).groupBy("state_id", "url_key").count().where("count > 1").isEmpty()
    assert not jobs.keyword_category(spark, odd).isEmpty() and not jobs.dictionary_brand(spark, odd).isEmpty()
