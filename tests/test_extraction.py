"""Links, titles and units on small hand-written inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.functions import titles
from pricelake.operators import extract, pricing
from pricelake.plans import jobs
from pricelake.sources import listings


@pytest.mark.parametrize(("href", "wanted"), [
    ("", "https://shop.example/a/b.html?q=1"), ("#top", "https://shop.example/a/b.html?q=1#top"),
    ("../x", "https://shop.example/x"), ("../../../x/./y", "https://shop.example/x/y"), ("c?d=../e", "https://shop.example/a/c?d=../e"),
    ("?p=2", "https://shop.example/a/b.html?p=2"), ("/r/../s/", "https://shop.example/s/"), ("//cdn.example/i", "https://cdn.example/i"),
    ("mailto:x", "mailto:x"), ("http://other.example", "http://other.example"), ("..", "https://shop.example/"),
])
def test_links_resolve_like_in_a_browser(spark, href, wanted):
    df = spark.createDataFrame([(href, "https://shop.example/a/b.html?q=1")], "href string, base string")
    assert df.select(extract.resolve_url(F.col("href"), F.col("base"))).first()[0] == wanted


def test_markup_is_reduced_to_single_spaces(spark):
    html = "<p>a&nbsp;&nbsp;\n b</p><script>x</script>"
    docs = spark.createDataFrame([(1, "product_page", 200, html)], "doc_id long, doc_type string, http_status int, body string")
    assert extract.clean_markup(docs).first().text == "a b"


def test_page_links_stay_on_the_site(spark):
    body = '<a href="#x"></a><a href="/p/1?utm_a=b&c=d#e"></a><a href=\'https://else.example/p/2\'></a><a href="../c/7"></a>'
    docs = spark.createDataFrame([(1, "https://s.example/a/b", "product_page", 200, body)],
                                 "doc_id long, url string, doc_type string, http_status int, body string")
    assert {(r.link, r.kind) for r in extract.page_links(docs).collect()} == {
        ("https://s.example/a/b", "other"), ("https://s.example/p/1?c=d", "product"), ("https://s.example/c/7", "category")}


@pytest.mark.parametrize(("title", "ram", "storage"), [
    ("Apple iPhone 13 128GB", None, 128), ("Galaxy S23 256GB 8GB RAM", 8, 256), ("Kit 2x8GB DDR4", 16, None),
    ("Laptop 16GB RAM 1TB SSD", 16, 1024), ("Note 12 8/256 GB", 8, 256), ("GPU 12GB RAM 4 GB", 4, None),
    ("Max 8GB memory", 8, None), ("Cable 2 m", None, None), (None, None, None),
])
def test_memory_and_storage_figures(spark, title, ram, storage):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(titles.ram_gb("title"), titles.storage_gb("title")).first()[:] == (ram, storage)


@pytest.mark.parametrize(("weight", "title", "wanted"), [
    ("1.5 L", "x", ("Liter", 1.5, 1.0)), ("6 pcs", "5 kg", ("Piece", 0.0, 6.0)), ("400", None, ("Piece", 0.0, 400.0)),
    ("2 trays", None, ("Trays", 2.0, 1.0)), ("N/A", "Rice 2.5KG bag", ("Kilogram", 2.5, 1.0)), (None, "5 golf balls", ("Piece", 0.0, 1.0)),
    (None, None, ("Piece", 0.0, 1.0)),
])
def test_units_of_weight_texts_and_titles(spark, weight, title, wanted):
    df = spark.createDataFrame([(weight, title)], "product_weight string, title string")
    row = pricing.add_units(df).first()
    assert (row.measuring_unit, row.weight_value, row.count_value) == wanted


def test_seller_files_are_read_by_header(spark, tmp_path):
    fields = list(listings.CONTRACT_FIELDS)
    for seller, order in (("a", fields), ("b", fields[::-1] + ["extra"])):
        (tmp_path / seller).mkdir()
        (tmp_path / seller / "x.csv").write_text(",".join(order) + "\n" + ",".join(f"{seller} {f}" for f in order) + "\n")
    rows = listings.read_seller_files(spark, [f"{tmp_path}/a", f"{tmp_path}/b"]).collect()
    assert {(r.seller_slug, *(r[f] for f in fields)) for r in rows} == {(s, *(f"{s} {f}" for f in fields)) for s in "ab"}
    (tmp_path / "b" / "x.csv").write_text("title\nx\n")
    with pytest.raises(listings.ContractError, match="product_url"):
        listings.read_seller_files(spark, [f"{tmp_path}/b"])


def test_failing_files_stop_a_strict_run(spark, odd):
    with pytest.raises(listings.ContractError, match="failed validation"):
        jobs.validate_listing_files(spark, odd, strict=True)


def test_product_page_becomes_a_contract_listing(spark):
    body = ('<meta property="og:title" content="Tea &amp; Co"><ul class="breadcrumb"><li>Home</li><li>Grocery</li><li>Tea</li></ul>'
            '<h1>Tea</h1><span class="price--now">EGP 90</span><span class="discount-badge">-10%</span><p>Save 10</p><img src="/i.jpg">'
            "<table><tr><th>Brand</th><td>Ruvex</td></tr></table>")
    docs = spark.createDataFrame([(1, "s", "https://s.example/product/tea", "product_page", 200, dt.datetime(2026, 1, 1), body)],
                                 "doc_id long, site string, url string, doc_type string, http_status int, fetched_at timestamp, body string")
    row = extract.product_pages(docs).first()
    assert (row.title, row.product_current_price, row.product_old_price, row.product_discount, row.product_category) == (
        "Tea & Co", "EGP 90", "100.0", "-10%", "Grocery")
    assert (row.product_image_url, row.product_brand, row.product_seller) == ("https://s.example/i.jpg", "Ruvex", "s")


def test_extraction_keeps_only_complete_listings(spark, odd, tmp_path):
    found = jobs.extract_listings(spark, odd, f"{tmp_path}/out")
    kept = found.where("kept")
    assert kept.where("product_url is null or title is null").isEmpty()
    assert spark.read.json(f"{tmp_path}/out/json").count() == kept.count() > 0


def test_brands_of_any_length_are_found_in_titles(spark, tmp_path):
    spark.createDataFrame([("x", "New Old North River Tea 5g", None), ("x", "Cup", "new old north river"), ("x", "Plain mug", None)],
                          "source_file string, title string, product_brand string").write.parquet(f"{tmp_path}/listings.parquet")
    spark.createDataFrame([], "rule_set string, position int, match string, target string").write.parquet(f"{tmp_path}/taxonomy_rules.parquet")
    found = {r.title: r.brand for r in jobs.dictionary_brand(spark, str(tmp_path)).collect()}
    assert found["New Old North River Tea 5g"] == "New Old North River"
